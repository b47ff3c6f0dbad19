SELECT f.fetched_at::DATE AS fetch_date, count(*) AS fetches,
       count(*) FILTER (WHERE f.reason IS NOT NULL) AS failed,
       sum(a.products)::BIGINT AS admitted,
       count(*) FILTER (WHERE epoch_us(f.landed_at) - epoch_us(f.fetched_at) > 3600000000) AS late
FROM fetches f JOIN page_audit_log a USING (fetch_id)
GROUP BY f.fetched_at::DATE

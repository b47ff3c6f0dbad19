WITH total AS (
  SELECT arg_max(body_count, (fetched_at, fetch_id)) AS total
  FROM fetches WHERE reason IS NULL AND page_no = 1
)
SELECT p::INTEGER AS page_no FROM total, range(1, ceil(total / 24.0)::BIGINT + 1) t(p)
WHERE total IS NOT NULL

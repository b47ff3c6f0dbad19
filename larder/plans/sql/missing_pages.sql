WITH total AS (
  SELECT arg_max(body_count, (fetched_at, fetch_id)) AS total
  FROM fetches WHERE reason IS NULL AND page_no = 1
), planned AS (
  SELECT p::INTEGER AS page_no FROM total, range(1, ceil(total / 24.0)::BIGINT + 1) t(p)
  WHERE total IS NOT NULL
)
SELECT pl.page_no,
       (SELECT count(DISTINCT f.fetch_id) FROM fetches f
        WHERE f.page_no = pl.page_no AND f.reason IS NOT NULL)::INTEGER AS failed_fetches
FROM planned pl
WHERE NOT EXISTS (SELECT 1 FROM fetches g WHERE g.page_no = pl.page_no AND g.reason IS NULL)

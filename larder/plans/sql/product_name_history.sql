WITH occ AS (
  SELECT product_id, p->>'product_name' AS product_name, fetched_at, fetch_id, position,
         lag(p->>'product_name') OVER w AS prev_name,
         row_number() OVER w AS k
  FROM admitted_products WHERE product_id IS NOT NULL
  WINDOW w AS (PARTITION BY product_id ORDER BY fetched_at, fetch_id, position)
), starts AS (
  SELECT * FROM occ WHERE k = 1 OR prev_name IS DISTINCT FROM product_name
)
SELECT product_id, product_name, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY product_id ORDER BY fetched_at, fetch_id, position) AS valid_to
FROM starts

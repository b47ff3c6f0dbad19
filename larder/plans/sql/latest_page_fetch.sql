SELECT page_no, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id,
       max(fetched_at) AS fetched_at,
       arg_max(n_products, (fetched_at, fetch_id)) AS n_products,
       count(DISTINCT fetch_id)::INTEGER AS good_fetches
FROM fetches WHERE reason IS NULL GROUP BY page_no

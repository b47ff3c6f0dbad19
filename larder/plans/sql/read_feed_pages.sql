SELECT fetch_id, page_no, fetched_at, landed_at, parse_ok, body_page, body_count, n_products
FROM fetches

SELECT fetch_id, page_no, fetched_at, reason FROM fetches WHERE reason IS NOT NULL

SELECT fetch_id, page_no, position, p->>'id' AS raw_id, p->>'lang' AS lang,
       admitted, has_name_key
FROM good_elements

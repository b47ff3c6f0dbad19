SELECT p->>'lang' AS lang, count(*) AS offered,
       count(*) FILTER (WHERE admitted) AS admitted,
       count(*) FILTER (WHERE NOT has_name_key) AS missing_name_key
FROM good_elements GROUP BY p->>'lang'

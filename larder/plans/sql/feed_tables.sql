-- Shared definitions of the feed and lookup tables, for DuckDB over the raw
-- tables feed_pages, taxonomy_docs and report_requests. The reference queries
-- beside this file are written against these names.
fetch_rows AS (
  SELECT fetch_id, any_value(page_no) AS page_no, any_value(fetched_at) AS fetched_at,
         any_value(landed_at) AS landed_at, any_value(body) AS body
  FROM feed_pages GROUP BY fetch_id
),
fetch_json AS (
  SELECT fetch_id, page_no, fetched_at, landed_at,
         CASE WHEN coalesce(json_valid(body), false) THEN body END AS j
  FROM fetch_rows
),
envelopes AS (
  SELECT fetch_id, page_no, fetched_at, landed_at,
         coalesce(json_type(j) = 'OBJECT', false) AS parse_ok,
         CASE WHEN json_type(j) = 'OBJECT' THEN j::JSON END AS obj
  FROM fetch_json
),
envelope_fields AS (
  SELECT fetch_id, page_no, fetched_at, landed_at, parse_ok,
         CASE WHEN json_type(obj, '$.products') = 'ARRAY' THEN obj->'products' END AS products,
         CASE WHEN json_type(obj, '$.page') IN ('UBIGINT', 'BIGINT')
                   OR (json_type(obj, '$.page') = 'VARCHAR'
                       AND regexp_full_match(obj->>'page', '-?[0-9]+'))
              THEN TRY_CAST(obj->>'page' AS INTEGER) END AS body_page,
         CASE WHEN json_type(obj, '$.count') IN ('UBIGINT', 'BIGINT')
                   OR (json_type(obj, '$.count') = 'VARCHAR'
                       AND regexp_full_match(obj->>'count', '-?[0-9]+'))
              THEN TRY_CAST(obj->>'count' AS BIGINT) END AS body_count
  FROM envelopes
),
elements AS (
  SELECT fetch_id, page_no, fetched_at, landed_at,
         unnest(json_extract(products, '$[*]')) AS p,
         (generate_subscripts(json_extract(products, '$[*]'), 1) - 1)::INTEGER AS position
  FROM envelope_fields WHERE products IS NOT NULL
),
element_fields AS (
  SELECT *,
         CASE WHEN json_type(p) = 'OBJECT' THEN json_keys(p) ELSE []::VARCHAR[] END AS keys
  FROM elements
),
element_flags AS (
  SELECT *,
         list_contains(keys, 'product_name') AS has_name_key,
         coalesce(p->>'lang', '') = 'en' AND list_contains(keys, 'lang')
           AND list_contains(keys, 'product_name') AS admitted,
         CASE WHEN json_type(p, '$.ingredients') = 'ARRAY'
              THEN json_array_length(p->'ingredients') ELSE 0 END AS n_ingredients,
         CASE WHEN json_type(p, '$.nutriments') = 'OBJECT'
              THEN len(json_keys(p->'nutriments')) ELSE 0 END AS n_nutrients,
         CASE WHEN json_type(p, '$.allergens_tags') = 'ARRAY'
              THEN json_array_length(p->'allergens_tags') ELSE 0 END AS n_allergens,
         CASE WHEN json_type(p, '$.brands_tags') = 'ARRAY'
              THEN json_array_length(p->'brands_tags') ELSE 0 END AS n_brands,
         CASE WHEN json_type(p, '$.categories_tags') = 'ARRAY'
              THEN json_array_length(p->'categories_tags') ELSE 0 END AS n_categories
  FROM element_fields
),
element_checks AS (
  SELECT *,
         NOT list_contains(keys, 'lang') AS lacks_lang,
         admitted AND (
           NOT list_contains(keys, 'id')
           OR (NOT list_contains(keys, '_id')
               AND (list_contains(keys, 'ingredients') OR list_contains(keys, 'nutriments')
                    OR n_allergens > 0 OR n_brands > 0 OR n_categories > 0))
           OR (list_contains(keys, 'allergens_tags')
               AND coalesce(json_type(p, '$.allergens_tags'), 'NULL') <> 'ARRAY')
           OR (list_contains(keys, 'brands_tags')
               AND coalesce(json_type(p, '$.brands_tags'), 'NULL') <> 'ARRAY')
           OR (list_contains(keys, 'categories_tags')
               AND coalesce(json_type(p, '$.categories_tags'), 'NULL') <> 'ARRAY')
         ) AS bad_product,
         admitted AND (
           (p->>'id' IS NOT NULL
            AND NOT (regexp_full_match(p->>'id', '[0-9]+')
                     AND TRY_CAST(p->>'id' AS BIGINT) IS NOT NULL))
           OR ((n_ingredients + n_nutrients + n_allergens + n_brands + n_categories) > 0
               AND p->>'_id' IS NOT NULL
               AND NOT (regexp_full_match(p->>'_id', '[0-9]+')
                        AND TRY_CAST(p->>'_id' AS BIGINT) IS NOT NULL))
         ) AS bad_id,
         admitted AND (
           coalesce(length(p->>'product_name') > 255, false)
           OR coalesce(list_bool_or(list_transform(json_extract_string(p, '$.ingredients[*].id'),
                                                   lambda x: length(x) > 255)), false)
           OR coalesce(list_bool_or(list_transform(json_extract_string(p, '$.ingredients[*].text'),
                                                   lambda x: length(x) > 255)), false)
           OR coalesce(list_bool_or(list_transform(json_extract_string(p, '$.allergens_tags[*]'),
                                                   lambda x: length(x) > 255)), false)
           OR coalesce(list_bool_or(list_transform(json_extract_string(p, '$.brands_tags[*]'),
                                                   lambda x: length(x) > 255)), false)
           OR coalesce(list_bool_or(list_transform(json_extract_string(p, '$.categories_tags[*]'),
                                                   lambda x: length(x) > 255)), false)
           OR coalesce(list_bool_or(list_transform(
                CASE WHEN json_type(p, '$.nutriments') = 'OBJECT'
                     THEN json_keys(p->'nutriments') ELSE []::VARCHAR[] END,
                lambda k: length(k) > 255 OR coalesce(length((p->'nutriments')->>k) > 255, false))),
                false)
         ) AS too_long
  FROM element_flags
),
fetch_checks AS (
  SELECT fetch_id, bool_or(lacks_lang) AS any_lacks_lang, bool_or(bad_product) AS any_bad_product,
         bool_or(bad_id) AS any_bad_id, bool_or(too_long) AS any_too_long
  FROM element_checks GROUP BY fetch_id
),
fetches AS (
  SELECT e.fetch_id, e.page_no, e.fetched_at, e.landed_at, e.parse_ok, e.body_page,
         e.body_count, json_array_length(e.products)::INTEGER AS n_products,
         CASE WHEN NOT e.parse_ok THEN 'unreadable'
              WHEN e.products IS NULL THEN 'no_products'
              WHEN e.body_page IS NULL THEN 'no_page'
              WHEN coalesce(c.any_lacks_lang, false) THEN 'no_lang'
              WHEN coalesce(c.any_bad_product, false) THEN 'bad_product'
              WHEN coalesce(c.any_bad_id, false) THEN 'bad_id'
              WHEN coalesce(c.any_too_long, false) THEN 'too_long' END AS reason
  FROM envelope_fields e LEFT JOIN fetch_checks c USING (fetch_id)
),
good_elements AS (
  SELECT x.* FROM element_checks x JOIN fetches f USING (fetch_id) WHERE f.reason IS NULL
),
admitted_products AS (
  SELECT *, TRY_CAST(p->>'id' AS BIGINT) AS product_id, TRY_CAST(p->>'_id' AS BIGINT) AS child_id
  FROM good_elements WHERE admitted
),
products AS (
  SELECT product_id, p->>'product_name' AS product_name FROM admitted_products
),
ingredient_elements AS (
  SELECT child_id, unnest(json_extract(p, '$.ingredients[*]')) AS i
  FROM admitted_products WHERE json_type(p, '$.ingredients') = 'ARRAY'
),
product_ingredients AS (
  SELECT child_id AS product_id, i->>'id' AS ingredient_id, i->>'text' AS ingredient_name
  FROM ingredient_elements
),
product_allergens AS (
  SELECT child_id AS product_id, unnest(json_extract_string(p, '$.allergens_tags[*]')) AS allergen_id
  FROM admitted_products WHERE json_type(p, '$.allergens_tags') = 'ARRAY'
),
product_brands AS (
  SELECT child_id AS product_id, unnest(json_extract_string(p, '$.brands_tags[*]')) AS brand_id
  FROM admitted_products WHERE json_type(p, '$.brands_tags') = 'ARRAY'
),
product_categories AS (
  SELECT child_id AS product_id,
         unnest(json_extract_string(p, '$.categories_tags[*]')) AS category_id
  FROM admitted_products WHERE json_type(p, '$.categories_tags') = 'ARRAY'
),
nutrient_keys AS (
  SELECT child_id, p, unnest(json_keys(p->'nutriments')) AS k
  FROM admitted_products WHERE json_type(p, '$.nutriments') = 'OBJECT'
),
product_nutrients AS (
  SELECT k AS nutrient_name, (p->'nutriments')->>k AS nutrient_value, child_id AS product_id
  FROM nutrient_keys
),
page_audit_log AS (
  SELECT f.fetch_id, f.page_no AS page,
         coalesce(CASE WHEN f.reason IS NULL THEN a.products END, 0)::INTEGER AS products,
         coalesce(CASE WHEN f.reason IS NULL THEN a.allergens END, 0)::INTEGER AS allergens,
         coalesce(CASE WHEN f.reason IS NULL THEN a.ingredients END, 0)::INTEGER AS ingredients,
         coalesce(CASE WHEN f.reason IS NULL THEN a.nutrients END, 0)::INTEGER AS nutrients,
         f.reason IS NOT NULL AS error_processing
  FROM fetches f LEFT JOIN (
    SELECT fetch_id, count(*) AS products, sum(n_allergens) AS allergens,
           sum(n_ingredients) AS ingredients, sum(n_nutrients) AS nutrients
    FROM admitted_products GROUP BY fetch_id) a USING (fetch_id)
),
latest_docs AS (
  SELECT d.* FROM taxonomy_docs d
  JOIN (SELECT taxonomy, max(fetched_at) AS fetched_at FROM taxonomy_docs GROUP BY taxonomy) m
    USING (taxonomy, fetched_at)
),
tag_records AS (
  SELECT taxonomy, unnest(json_extract(body::JSON, '$.tags[*]')) AS r
  FROM latest_docs WHERE taxonomy IN ('allergens', 'ingredients', 'brands', 'categories')
),
tag_fields AS (
  SELECT taxonomy, r->>'id' AS id,
         CASE WHEN json_type(r, '$.known') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(r->>'known' AS INTEGER) END AS known,
         r->>'name' AS name,
         CASE WHEN json_type(r, '$.products') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(r->>'products' AS INTEGER) END AS products,
         r->>'url' AS url, r->>'sameAs' AS same_as
  FROM tag_records
),
allergens_reference AS (
  SELECT id AS allergen_id, known, name AS allergen_name, products, url, same_as
  FROM tag_fields WHERE taxonomy = 'allergens'
),
ingredients_reference AS (
  SELECT id AS ingredient_id, known, name AS ingredient_name, products, url, same_as
  FROM tag_fields WHERE taxonomy = 'ingredients'
),
brands_reference AS (
  SELECT id AS brand_id, known, name AS brand_name, products, url
  FROM tag_fields WHERE taxonomy = 'brands'
),
categories_reference AS (
  SELECT id AS category_id, known, name AS category_name, products, url
  FROM tag_fields WHERE taxonomy = 'categories'
),
nutrient_records AS (
  SELECT unnest(json_extract(body::JSON, '$.nutrients[*]')) AS r
  FROM latest_docs WHERE taxonomy = 'nutrients'
),
nutrients_reference AS (
  SELECT r->>'id' AS nutrient_id,
         CASE WHEN json_type(r, '$.important') = 'BOOLEAN'
              THEN (r->>'important')::BOOLEAN END AS important,
         CASE WHEN json_type(r, '$.display_in_edit_form') = 'BOOLEAN'
              THEN (r->>'display_in_edit_form')::BOOLEAN END AS display_in_edit_form,
         r->>'name' AS nutrient_name
  FROM nutrient_records
)

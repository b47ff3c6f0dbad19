SELECT product_id,
       arg_max(p->>'product_name', (fetched_at, fetch_id, position)) AS product_name,
       arg_max(fetch_id, (fetched_at, fetch_id, position)) AS fetch_id,
       max(fetched_at) AS fetched_at,
       arg_max(n_allergens, (fetched_at, fetch_id, position))::INTEGER AS n_allergens,
       arg_max(CASE WHEN json_type(p, '$.last_modified_t') IN ('UBIGINT', 'BIGINT')
                    THEN TRY_CAST(p->>'last_modified_t' AS BIGINT) END,
               (fetched_at, fetch_id, position)) AS last_modified_t
FROM admitted_products WHERE product_id IS NOT NULL GROUP BY product_id

WITH records AS (
  SELECT taxonomy, id AS tag_id, products FROM tag_fields
  UNION ALL SELECT 'nutrients', nutrient_id, NULL FROM nutrients_reference
)
SELECT taxonomy, tag_id, count(*)::INTEGER AS copies, count(DISTINCT products)::INTEGER AS distinct_counts
FROM records WHERE tag_id IS NOT NULL GROUP BY taxonomy, tag_id HAVING count(*) > 1

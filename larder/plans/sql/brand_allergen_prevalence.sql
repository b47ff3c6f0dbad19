WITH b AS (SELECT DISTINCT product_id, brand_id FROM product_brands WHERE product_id IS NOT NULL),
a AS (SELECT DISTINCT product_id, allergen_id FROM product_allergens WHERE product_id IS NOT NULL),
per_brand AS (SELECT brand_id, count(*) AS brand_products FROM b GROUP BY brand_id)
SELECT b.brand_id, a.allergen_id, count(*) AS products, any_value(pb.brand_products) AS brand_products,
       count(*) / any_value(pb.brand_products) AS share
FROM b JOIN a USING (product_id) JOIN per_brand pb ON pb.brand_id IS NOT DISTINCT FROM b.brand_id
GROUP BY b.brand_id, a.allergen_id

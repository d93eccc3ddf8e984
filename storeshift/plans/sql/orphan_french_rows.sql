-- French lines whose base SKU matches no English line of their site
WITH lines AS (SELECT DISTINCT * FROM catalog_rows WHERE sku IS NOT NULL),
fr AS (SELECT id, blog_id, sku, replace(sku, '_fr', '') AS base_sku, name FROM lines WHERE contains(sku, '_fr')),
en AS (SELECT DISTINCT blog_id, sku FROM lines WHERE NOT contains(sku, '_fr'))
SELECT fr.* FROM fr
WHERE NOT EXISTS (SELECT 1 FROM en WHERE en.blog_id = fr.blog_id AND en.sku = fr.base_sku)

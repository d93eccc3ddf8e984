-- French catalog lines of all sites with the SKU they translate
SELECT DISTINCT id, blog_id, sku, replace(sku, '_fr', '') AS base_sku, name
FROM catalog_rows
WHERE sku IS NOT NULL AND contains(sku, '_fr')

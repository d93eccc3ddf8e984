-- SKU without its namespace (second ':' field)
SELECT DISTINCT id, sku, split_part(sku, ':', 2) AS short_sku FROM catalog_rows WHERE sku IS NOT NULL

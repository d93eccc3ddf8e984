-- English products and parents of site 1 without a French copy
WITH lines AS (SELECT DISTINCT * FROM catalog_rows WHERE blog_id = 1 AND sku IS NOT NULL)
SELECT id, sku, name FROM lines
WHERE NOT contains(sku, '_fr') AND type IS DISTINCT FROM 'variation'
  AND sku NOT IN (SELECT replace(sku, '_fr', '') FROM lines WHERE contains(sku, '_fr'))

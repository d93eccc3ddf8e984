-- English catalog lines of site 1: no '_fr' SKU, a null name read as 'nan', no '#REF!' name
WITH lines AS (SELECT DISTINCT * FROM catalog_rows WHERE blog_id = 1)
SELECT id, type, sku, coalesce(name, 'nan') AS name
FROM lines
WHERE NOT coalesce(contains(sku, '_fr'), false)
  AND NOT contains(coalesce(name, 'nan'), '#REF!')

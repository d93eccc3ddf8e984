-- SKUs held by two or more products of one site
WITH lines AS (SELECT DISTINCT id, blog_id, type, sku FROM catalog_rows WHERE sku IS NOT NULL)
SELECT blog_id, sku, list_sort(list(id)) AS ids,
       count(*) FILTER (WHERE type IS DISTINCT FROM 'variation') AS parents,
       contains(sku, '_fr') AS french
FROM lines GROUP BY blog_id, sku HAVING count(DISTINCT id) >= 2

-- the 20 product names held by most products per site
WITH lines AS (SELECT DISTINCT * FROM catalog_rows),
c AS (
  SELECT blog_id, name, count(DISTINCT id) AS products FROM lines
  WHERE (sku IS NULL OR NOT contains(sku, '_fr')) AND type IS DISTINCT FROM 'variation'
    AND name IS NOT NULL AND NOT contains(name, '#REF!')
  GROUP BY blog_id, name HAVING count(DISTINCT id) >= 2),
r AS (SELECT *, row_number() OVER (PARTITION BY blog_id ORDER BY products DESC, name) AS rnk FROM c)
SELECT blog_id, name, CAST(rnk AS INTEGER) AS rank, products FROM r WHERE rnk <= 20

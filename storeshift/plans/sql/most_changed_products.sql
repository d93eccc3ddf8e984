-- the 20 most often changed products per site
WITH c AS (SELECT DISTINCT * FROM catalog_changes),
per AS (
  SELECT id, min(blog_id) AS blog_id, count(*) AS changes, max(exported_at) AS last_change,
         arg_max(sku, exported_at) AS sku, arg_max(name, exported_at) AS name
  FROM c GROUP BY id),
r AS (SELECT *, row_number() OVER (PARTITION BY blog_id ORDER BY changes DESC, id) AS rnk FROM per)
SELECT blog_id, id, CAST(rnk AS INTEGER) AS rank, changes, last_change, sku, name FROM r WHERE rnk <= 20

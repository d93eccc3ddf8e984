-- distinct change lines and products per site and UTC week starting Monday
WITH c AS (SELECT DISTINCT * FROM catalog_changes)
SELECT blog_id, date_trunc('week', exported_at) AS week_start, count(*) AS lines,
       count(DISTINCT id) AS products
FROM c GROUP BY blog_id, date_trunc('week', exported_at)

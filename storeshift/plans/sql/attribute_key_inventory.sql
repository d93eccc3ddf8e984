-- distinct products per site and attribute key (complete slots only)
WITH lines AS (SELECT DISTINCT * FROM catalog_rows),
slots AS (
  SELECT blog_id, id, attr_1_name AS key FROM lines WHERE attr_1_name IS NOT NULL AND attr_1_value IS NOT NULL
  UNION ALL
  SELECT blog_id, id, attr_2_name FROM lines WHERE attr_2_name IS NOT NULL AND attr_2_value IS NOT NULL
  UNION ALL
  SELECT blog_id, id, attr_3_name FROM lines WHERE attr_3_name IS NOT NULL AND attr_3_value IS NOT NULL)
SELECT blog_id, key, count(DISTINCT id) AS products FROM slots GROUP BY blog_id, key

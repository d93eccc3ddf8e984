-- vendors (Manufacturer attribute) per site with product counts
WITH lines AS (
  SELECT DISTINCT * FROM catalog_rows
  WHERE (sku IS NULL OR NOT contains(sku, '_fr')) AND type IS DISTINCT FROM 'variation'
    AND (name IS NULL OR NOT contains(name, '#REF!'))),
v AS (
  SELECT blog_id, id, attr_1_value AS vendor FROM lines WHERE attr_1_name = 'Manufacturer' AND attr_1_value IS NOT NULL
  UNION ALL
  SELECT blog_id, id, attr_2_value FROM lines WHERE attr_2_name = 'Manufacturer' AND attr_2_value IS NOT NULL
  UNION ALL
  SELECT blog_id, id, attr_3_value FROM lines WHERE attr_3_name = 'Manufacturer' AND attr_3_value IS NOT NULL)
SELECT blog_id, vendor, count(DISTINCT id) AS products FROM v GROUP BY blog_id, vendor

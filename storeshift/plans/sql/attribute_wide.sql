-- packaging, Manufacturer and color attribute of every line with a complete slot
WITH lines AS (SELECT DISTINCT * FROM catalog_rows)
SELECT id,
  coalesce(CASE WHEN attr_1_name = 'packaging' THEN attr_1_value END,
           CASE WHEN attr_2_name = 'packaging' THEN attr_2_value END,
           CASE WHEN attr_3_name = 'packaging' THEN attr_3_value END) AS packaging,
  coalesce(CASE WHEN attr_1_name = 'Manufacturer' THEN attr_1_value END,
           CASE WHEN attr_2_name = 'Manufacturer' THEN attr_2_value END,
           CASE WHEN attr_3_name = 'Manufacturer' THEN attr_3_value END) AS manufacturer,
  coalesce(CASE WHEN attr_1_name = 'color' THEN attr_1_value END,
           CASE WHEN attr_2_name = 'color' THEN attr_2_value END,
           CASE WHEN attr_3_name = 'color' THEN attr_3_value END) AS color
FROM lines
WHERE (attr_1_name IS NOT NULL AND attr_1_value IS NOT NULL)
   OR (attr_2_name IS NOT NULL AND attr_2_value IS NOT NULL)
   OR (attr_3_name IS NOT NULL AND attr_3_value IS NOT NULL)

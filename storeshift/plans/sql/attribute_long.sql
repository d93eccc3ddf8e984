-- one row per complete attribute slot of every distinct catalog line
WITH lines AS (SELECT DISTINCT * FROM catalog_rows)
SELECT id, 1 AS slot, attr_1_name AS key, attr_1_value AS value FROM lines
WHERE attr_1_name IS NOT NULL AND attr_1_value IS NOT NULL
UNION ALL
SELECT id, 2, attr_2_name, attr_2_value FROM lines
WHERE attr_2_name IS NOT NULL AND attr_2_value IS NOT NULL
UNION ALL
SELECT id, 3, attr_3_name, attr_3_value FROM lines
WHERE attr_3_name IS NOT NULL AND attr_3_value IS NOT NULL

-- variations and distinct packaging options of each parent product of site 1
WITH lines AS (
  SELECT DISTINCT * FROM catalog_rows WHERE blog_id = 1 AND sku IS NOT NULL AND NOT contains(sku, '_fr')),
p AS (SELECT id, sku FROM lines WHERE type IS DISTINCT FROM 'variation'),
v AS (SELECT *, split_part(sku, '-', 1) AS pkey FROM lines WHERE type = 'variation'),
opts AS (
  SELECT pkey, attr_1_value AS o FROM v WHERE attr_1_name = 'packaging' AND attr_1_value IS NOT NULL
  UNION ALL SELECT pkey, attr_2_value FROM v WHERE attr_2_name = 'packaging' AND attr_2_value IS NOT NULL
  UNION ALL SELECT pkey, attr_3_value FROM v WHERE attr_3_name = 'packaging' AND attr_3_value IS NOT NULL),
vc AS (SELECT pkey, count(DISTINCT id) AS variations FROM v GROUP BY pkey),
oc AS (SELECT pkey, count(DISTINCT o) AS distinct_options FROM opts GROUP BY pkey)
SELECT p.id, p.sku, coalesce(vc.variations, 0) AS variations, coalesce(oc.distinct_options, 0) AS distinct_options
FROM p LEFT JOIN vc ON vc.pkey = p.sku LEFT JOIN oc ON oc.pkey = p.sku

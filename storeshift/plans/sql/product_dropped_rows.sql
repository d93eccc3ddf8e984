-- lines of site 1 the product import drops, with the first reason that applies
WITH lines AS (SELECT DISTINCT * FROM catalog_rows WHERE blog_id = 1),
f AS (
  SELECT *,
    coalesce(contains(sku, '_fr'), false) AS fr,
    contains(coalesce(name, 'nan'), '#REF!') AS ref,
    NOT ((attr_1_name IS NOT NULL AND attr_1_value IS NOT NULL)
      OR (attr_2_name IS NOT NULL AND attr_2_value IS NOT NULL)
      OR (attr_3_name IS NOT NULL AND attr_3_value IS NOT NULL)) AS noattr,
    split_part(coalesce(sku, ''), '-', 1) AS pkey
  FROM lines),
parents AS (
  SELECT DISTINCT sku FROM f
  WHERE NOT fr AND NOT ref AND NOT noattr AND type IS DISTINCT FROM 'variation' AND sku IS NOT NULL),
r AS (
  SELECT id, sku, name,
    CASE WHEN fr THEN 'french' WHEN ref THEN 'ref_name' WHEN noattr THEN 'no_attributes'
         WHEN pkey NOT IN (SELECT sku FROM parents) THEN 'no_parent' END AS reason
  FROM f)
SELECT * FROM r WHERE reason IS NOT NULL

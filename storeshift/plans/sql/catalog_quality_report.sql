-- every (line, problem) of the whole catalog
WITH copies AS (SELECT id, count(*) AS copies FROM catalog_rows GROUP BY id),
lines AS (SELECT DISTINCT * FROM catalog_rows),
parents AS (
  SELECT DISTINCT blog_id, sku FROM lines
  WHERE type IS DISTINCT FROM 'variation' AND sku IS NOT NULL AND NOT contains(sku, '_fr')),
f AS (
  SELECT l.*, c.copies, p.sku IS NOT NULL AS has_parent
  FROM lines l JOIN copies c ON c.id = l.id
  LEFT JOIN parents p ON p.blog_id = l.blog_id AND p.sku = split_part(coalesce(l.sku, ''), '-', 1))
SELECT id, blog_id, 'repeated_line' AS problem FROM f WHERE copies > 1
UNION ALL SELECT id, blog_id, 'null_sku' FROM f WHERE sku IS NULL
UNION ALL SELECT id, blog_id, 'sku_without_colon' FROM f WHERE sku IS NOT NULL AND NOT contains(sku, ':')
UNION ALL SELECT id, blog_id, 'ref_name' FROM f WHERE contains(name, '#REF!')
UNION ALL SELECT id, blog_id, 'null_name' FROM f WHERE name IS NULL
UNION ALL SELECT id, blog_id, 'no_attributes' FROM f
  WHERE NOT ((attr_1_name IS NOT NULL AND attr_1_value IS NOT NULL)
          OR (attr_2_name IS NOT NULL AND attr_2_value IS NOT NULL)
          OR (attr_3_name IS NOT NULL AND attr_3_value IS NOT NULL))
UNION ALL SELECT id, blog_id, 'unknown_type' FROM f
  WHERE type IS NULL OR type NOT IN ('simple', 'variable', 'variation')
UNION ALL SELECT id, blog_id, 'orphan_variation' FROM f WHERE type = 'variation' AND NOT has_parent
UNION ALL SELECT id, blog_id, 'missing_price' FROM f
  WHERE type IN ('variation', 'simple') AND regular_price IS NULL
UNION ALL SELECT id, blog_id, 'sale_above_regular' FROM f WHERE sale_price > regular_price

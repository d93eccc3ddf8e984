-- ids whose newest line is new or differs from the snapshot, with the changed columns
WITH snap AS (SELECT DISTINCT * FROM catalog_rows),
cur AS (SELECT DISTINCT ON (id) * FROM (SELECT * FROM catalog_rows UNION ALL SELECT * FROM catalog_changes)
        ORDER BY id, exported_at DESC),
j AS (
  SELECT c.id, c.blog_id, c.exported_at, s.id IS NULL AS is_new,
    list_filter([
      CASE WHEN c.attr_1_name IS DISTINCT FROM s.attr_1_name THEN 'attr_1_name' END,
      CASE WHEN c.attr_1_value IS DISTINCT FROM s.attr_1_value THEN 'attr_1_value' END,
      CASE WHEN c.attr_2_name IS DISTINCT FROM s.attr_2_name THEN 'attr_2_name' END,
      CASE WHEN c.attr_2_value IS DISTINCT FROM s.attr_2_value THEN 'attr_2_value' END,
      CASE WHEN c.attr_3_name IS DISTINCT FROM s.attr_3_name THEN 'attr_3_name' END,
      CASE WHEN c.attr_3_value IS DISTINCT FROM s.attr_3_value THEN 'attr_3_value' END,
      CASE WHEN c.blog_id IS DISTINCT FROM s.blog_id THEN 'blog_id' END,
      CASE WHEN c.categories IS DISTINCT FROM s.categories THEN 'categories' END,
      CASE WHEN c.description IS DISTINCT FROM s.description THEN 'description' END,
      CASE WHEN c.images IS DISTINCT FROM s.images THEN 'images' END,
      CASE WHEN c.name IS DISTINCT FROM s.name THEN 'name' END,
      CASE WHEN c.published IS DISTINCT FROM s.published THEN 'published' END,
      CASE WHEN c.regular_price IS DISTINCT FROM s.regular_price THEN 'regular_price' END,
      CASE WHEN c.sale_price IS DISTINCT FROM s.sale_price THEN 'sale_price' END,
      CASE WHEN c.sku IS DISTINCT FROM s.sku THEN 'sku' END,
      CASE WHEN c.tags IS DISTINCT FROM s.tags THEN 'tags' END,
      CASE WHEN c.tax_status IS DISTINCT FROM s.tax_status THEN 'tax_status' END,
      CASE WHEN c.type IS DISTINCT FROM s.type THEN 'type' END,
      CASE WHEN c.weight_lbs IS DISTINCT FROM s.weight_lbs THEN 'weight_lbs' END], lambda x: x IS NOT NULL) AS diff
  FROM cur c LEFT JOIN snap s ON s.id = c.id)
SELECT id, blog_id, CASE WHEN is_new THEN 'new' ELSE 'changed' END AS status,
       CASE WHEN is_new THEN NULL ELSE diff END AS changed, exported_at
FROM j WHERE is_new OR len(diff) > 0

-- product image, variant image and image position of each English line of site 1
WITH lines AS (SELECT DISTINCT * FROM catalog_rows WHERE blog_id = 1),
e AS (SELECT *, CASE WHEN type = 'variation' THEN '' ELSE images END AS image_src FROM lines
      WHERE NOT coalesce(contains(sku, '_fr'), false) AND NOT contains(coalesce(name, 'nan'), '#REF!'))
SELECT id, image_src, CASE WHEN type = 'variation' THEN images ELSE '' END AS variant_image,
       CAST(CASE WHEN length(image_src) < 10 THEN NULL ELSE 1 END AS INTEGER) AS image_position
FROM e

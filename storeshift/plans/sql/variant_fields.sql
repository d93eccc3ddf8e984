-- flags, grams, option and prices of each English line of site 1
WITH lines AS (SELECT DISTINCT * FROM catalog_rows WHERE blog_id = 1),
e AS (SELECT * FROM lines
      WHERE NOT coalesce(contains(sku, '_fr'), false) AND NOT contains(coalesce(name, 'nan'), '#REF!'))
SELECT id,
  CASE WHEN published = 1 THEN 'TRUE' ELSE 'FALSE' END AS published_flag,
  CASE WHEN tax_status = 'taxable' THEN 'TRUE' ELSE 'FALSE' END AS taxable_flag,
  CAST(round_even(coalesce(weight_lbs * 453.59, 0), 0) AS BIGINT) AS grams,
  CASE WHEN type = 'simple' THEN 'Title' ELSE 'Packaging' END AS option_name,
  CASE WHEN type = 'simple' THEN 'Default Title'
       ELSE coalesce(CASE WHEN attr_1_name = 'packaging' THEN attr_1_value END,
                     CASE WHEN attr_2_name = 'packaging' THEN attr_2_value END,
                     CASE WHEN attr_3_name = 'packaging' THEN attr_3_value END) END AS option_value,
  regular_price AS price, sale_price AS compare_at_price
FROM e

-- English products, translated ones, French lines and share per site
WITH lines AS (SELECT DISTINCT * FROM catalog_rows WHERE sku IS NOT NULL),
fr AS (SELECT blog_id, id, replace(sku, '_fr', '') AS base FROM lines WHERE contains(sku, '_fr')),
frb AS (SELECT DISTINCT blog_id, base FROM fr),
en AS (
  SELECT l.blog_id, l.id, b.base IS NOT NULL AS hit FROM lines l
  LEFT JOIN frb b ON b.blog_id = l.blog_id AND b.base = l.sku
  WHERE NOT contains(l.sku, '_fr') AND l.type IS DISTINCT FROM 'variation'),
e AS (SELECT blog_id, count(*) AS english, count(*) FILTER (WHERE hit) AS translated FROM en GROUP BY blog_id),
f AS (SELECT blog_id, count(*) AS french FROM fr GROUP BY blog_id)
SELECT s.blog_id, coalesce(english, 0) AS english, coalesce(translated, 0) AS translated,
       coalesce(french, 0) AS french,
       CASE WHEN coalesce(english, 0) > 0 THEN translated / english END AS share
FROM shop_sites s LEFT JOIN e ON e.blog_id = s.blog_id LEFT JOIN f ON f.blog_id = s.blog_id

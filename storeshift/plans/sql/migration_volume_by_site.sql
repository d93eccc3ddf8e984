-- catalog and membership volumes per site
WITH l AS (SELECT DISTINCT id, blog_id, type, sku FROM catalog_rows),
c AS (
  SELECT blog_id, count(*) AS lines,
         count(*) FILTER (WHERE type = 'variation') AS variations,
         count(*) FILTER (WHERE type IS DISTINCT FROM 'variation'
                            AND (sku IS NULL OR NOT contains(sku, '_fr'))) AS parents,
         count(*) FILTER (WHERE contains(sku, '_fr')) AS french
  FROM l GROUP BY blog_id),
m AS (
  SELECT blog_id, count(DISTINCT user_id) AS members,
         count(DISTINCT user_id) FILTER (WHERE user_id IN (SELECT user_id FROM customer_profiles)) AS with_profile
  FROM site_users GROUP BY blog_id)
SELECT s.blog_id, coalesce(lines, 0) AS lines, coalesce(parents, 0) AS parents,
       coalesce(variations, 0) AS variations, coalesce(french, 0) AS french,
       coalesce(members, 0) AS members, coalesce(with_profile, 0) AS with_profile
FROM shop_sites s LEFT JOIN c ON c.blog_id = s.blog_id LEFT JOIN m ON m.blog_id = s.blog_id

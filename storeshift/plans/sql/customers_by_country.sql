-- customers per site and shipping country
WITH m AS (SELECT DISTINCT blog_id, user_id FROM site_users),
p AS (SELECT DISTINCT ON (user_id) * FROM customer_profiles ORDER BY user_id, updated_at DESC)
SELECT m.blog_id, p.shipping_country AS country_code, c.country_name,
       count(*) AS customers,
       count(*) FILTER (WHERE p.shipping_state IS NOT NULL AND p.shipping_state <> '') AS with_state
FROM m LEFT JOIN p ON p.user_id = m.user_id
LEFT JOIN geo_countries c ON c.country_code = p.shipping_country
GROUP BY m.blog_id, p.shipping_country, c.country_name

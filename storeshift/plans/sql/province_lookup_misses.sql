-- exported customers whose country or state code finds no name
WITH m AS (SELECT DISTINCT blog_id, user_id FROM site_users),
p AS (SELECT DISTINCT ON (user_id) * FROM customer_profiles ORDER BY user_id, updated_at DESC),
f AS (
  SELECT m.blog_id, m.user_id, p.shipping_country, p.shipping_state,
    NOT EXISTS (SELECT 1 FROM geo_countries c WHERE c.country_code = p.shipping_country) AS country_missing,
    NOT EXISTS (SELECT 1 FROM geo_states s
                WHERE s.country_code = p.shipping_country AND s.state_code = p.shipping_state) AS state_missing
  FROM m JOIN p ON p.user_id = m.user_id)
SELECT * FROM f WHERE country_missing OR state_missing

-- customer import rows of site 1
WITH m AS (SELECT DISTINCT blog_id, user_id, email FROM site_users WHERE blog_id = 1),
p AS (SELECT DISTINCT ON (user_id) * FROM customer_profiles ORDER BY user_id, updated_at DESC)
SELECT m.user_id, p.first_name, p.last_name, m.email, p.shipping_company AS company,
       p.shipping_address_1 AS address1, p.shipping_address_2 AS address2, p.shipping_city AS city,
       s.state_name AS province, p.shipping_state AS province_code, c.country_name AS country,
       p.shipping_country AS country_code, p.shipping_postcode AS zip, p.billing_phone AS phone,
       'no' AS accepts_marketing, '0.00' AS total_spent, '0' AS total_orders,
       '' AS tags, '' AS note, '' AS tax_exempt
FROM m LEFT JOIN p ON p.user_id = m.user_id
LEFT JOIN geo_states s ON s.country_code = p.shipping_country AND s.state_code = p.shipping_state
LEFT JOIN geo_countries c ON c.country_code = p.shipping_country

-- site members with no customer profile
SELECT DISTINCT blog_id, user_id, email, role FROM site_users
WHERE user_id NOT IN (SELECT user_id FROM customer_profiles)

-- profiles of users that belong to no site, with their number of rows
SELECT user_id, count(*) AS rows FROM customer_profiles
WHERE user_id NOT IN (SELECT user_id FROM site_users) GROUP BY user_id

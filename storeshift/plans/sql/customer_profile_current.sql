-- the newest profile row of every user
SELECT DISTINCT ON (user_id) * FROM customer_profiles ORDER BY user_id, updated_at DESC

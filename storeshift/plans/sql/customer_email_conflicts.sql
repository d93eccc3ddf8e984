-- normalized e-mail addresses shared by several users of one site
WITH u AS (
  SELECT DISTINCT blog_id, user_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email FROM site_users)
SELECT blog_id, email, count(DISTINCT user_id) AS users, list_sort(list(DISTINCT user_id)) AS user_ids
FROM u WHERE email IS NOT NULL AND email <> ''
GROUP BY blog_id, email HAVING count(DISTINCT user_id) >= 2

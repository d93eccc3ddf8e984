-- users of two or more sites, with the sites and the e-mail when all rows agree
WITH u AS (SELECT DISTINCT * FROM site_users)
SELECT user_id, list_sort(list(DISTINCT blog_id)) AS sites,
       CASE WHEN count(*) = count(email) AND min(email) = max(email) THEN min(email) END AS email
FROM u GROUP BY user_id HAVING count(DISTINCT blog_id) >= 2

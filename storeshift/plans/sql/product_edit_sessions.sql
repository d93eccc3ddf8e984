-- change lines of each id grouped into sessions split by gaps of more than 30 minutes
WITH c AS (SELECT DISTINCT * FROM catalog_changes),
o AS (SELECT id, blog_id, exported_at,
             lag(exported_at) OVER (PARTITION BY id ORDER BY exported_at) AS prev FROM c),
s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR exported_at - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY id ORDER BY exported_at RANGE UNBOUNDED PRECEDING) AS sess
  FROM o)
SELECT id, min(blog_id) AS blog_id, min(exported_at) AS session_start, max(exported_at) AS session_end,
       count(*) AS lines
FROM s GROUP BY id, sess

-- price versions of every id as validity intervals
WITH lines AS (SELECT DISTINCT * FROM (SELECT * FROM catalog_rows UNION ALL SELECT * FROM catalog_changes)),
o AS (
  SELECT id, blog_id, exported_at, regular_price, sale_price,
         row_number() OVER w AS rn, lag(regular_price) OVER w AS pr, lag(sale_price) OVER w AS ps
  FROM lines
  WINDOW w AS (PARTITION BY id ORDER BY exported_at, regular_price NULLS FIRST, sale_price NULLS FIRST)),
s AS (
  SELECT *, CASE WHEN rn = 1 OR regular_price IS DISTINCT FROM pr OR sale_price IS DISTINCT FROM ps
                 THEN 1 ELSE 0 END AS st FROM o),
v AS (SELECT *, sum(st) OVER (PARTITION BY id ORDER BY rn) AS ver FROM s),
g AS (
  SELECT id, ver, min(exported_at) AS valid_from, min(regular_price) AS regular_price,
         min(sale_price) AS sale_price, count(*) AS lines
  FROM v GROUP BY id, ver)
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY ver) AS valid_to,
       regular_price, sale_price, lines
FROM g

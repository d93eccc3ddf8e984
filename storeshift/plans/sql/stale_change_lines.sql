-- change lines beaten by a newer line of the same id
WITH c AS (SELECT DISTINCT id, exported_at FROM catalog_changes),
n AS (SELECT id, max(exported_at) AS newest FROM (
        SELECT id, exported_at FROM catalog_rows UNION ALL SELECT id, exported_at FROM catalog_changes)
      GROUP BY id),
s AS (SELECT id, max(exported_at) AS snap FROM catalog_rows GROUP BY id)
SELECT c.id, c.exported_at, n.newest, coalesce(c.exported_at < s.snap, false) AS before_snapshot
FROM c JOIN n ON n.id = c.id LEFT JOIN s ON s.id = c.id
WHERE c.exported_at < n.newest

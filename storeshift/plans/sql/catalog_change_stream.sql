-- current catalog after all change lines: newest line per id over snapshot and changes
SELECT DISTINCT ON (id) * FROM (SELECT * FROM catalog_rows UNION ALL SELECT * FROM catalog_changes)
ORDER BY id, exported_at DESC

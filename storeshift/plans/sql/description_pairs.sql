-- paragraph-wrapped description pairs of site 1, English line x French copy
WITH lines AS (SELECT DISTINCT * FROM catalog_rows WHERE blog_id = 1 AND sku IS NOT NULL),
en AS (SELECT * FROM lines WHERE NOT contains(sku, '_fr')),
fr AS (SELECT *, replace(sku, '_fr', '') AS base FROM lines WHERE contains(sku, '_fr'))
SELECT en.id AS en_id, fr.id AS fr_id,
       '<p>' || en.description || '</p>' AS source, '<p>' || fr.description || '</p>' AS target
FROM en JOIN fr ON en.sku = fr.base
WHERE en.description IS NOT NULL AND fr.description IS NOT NULL

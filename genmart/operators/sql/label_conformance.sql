-- Raw labels equal to no published member name, byte for byte.
WITH labels AS (
    SELECT 'geo' AS column_name, geo AS label FROM generation_raw
    UNION ALL SELECT 'producer_class', producer_class FROM generation_raw
    UNION ALL SELECT 'generation_type', generation_type FROM generation_raw
),
known AS (
    SELECT 'geo' AS column_name, GEO AS label FROM geographies
    UNION ALL SELECT 'producer_class', member_name FROM cube_members WHERE dimension = 'Class of electricity producer'
    UNION ALL SELECT 'generation_type', member_name FROM cube_members WHERE dimension = 'Type of electricity generation'
)
SELECT l.column_name, l.label, count(*) AS n_rows
FROM labels l
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.column_name = l.column_name AND k.label = l.label)
GROUP BY l.column_name, l.label

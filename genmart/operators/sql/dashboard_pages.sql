-- The four default pages, each cut out of the clean table on its own.
WITH clean AS (
    SELECT * FROM ({current_clean}) WHERE region IS NOT NULL AND source IS NOT NULL
),
selected AS (
    SELECT 1 AS selection, * FROM clean
    WHERE region = (SELECT coalesce(max(CASE WHEN region = 'Ontario' THEN region END), min(region)) FROM clean)
    UNION ALL
    SELECT 2, * FROM clean WHERE region = (SELECT max(region) FROM clean) AND year(date) BETWEEN 2020 AND 2026
    UNION ALL
    SELECT 3, * FROM clean
    WHERE region = (SELECT coalesce(max(CASE WHEN region = 'Ontario' THEN region END), min(region)) FROM clean)
        AND source IN ('Wind turbine', 'Solar photovoltaic') AND year(date) BETWEEN 2015 AND 2024
),
figures AS (
    SELECT s.selection, coalesce(sum(generation_mwh), 0) / 1000 AS gwh, count(DISTINCT source) AS sources,
        count(DISTINCT date) AS months, max(year(date)) AS latest
    FROM (VALUES (1), (2), (3), (4)) AS s(selection) LEFT JOIN selected USING (selection) GROUP BY s.selection
)
SELECT selection, 'total_gwh' AS panel, CAST(NULL AS VARCHAR) AS source, CAST(NULL AS DATE) AS date, CAST(gwh AS DOUBLE) AS value FROM figures
UNION ALL SELECT selection, 'n_sources', NULL, NULL, sources FROM figures
UNION ALL SELECT selection, 'n_months', NULL, NULL, months FROM figures
UNION ALL SELECT selection, 'series', source, date, sum(generation_mwh) FROM selected GROUP BY selection, source, date
UNION ALL
SELECT selection, 'mix', source, NULL, sum(generation_mwh) FROM selected JOIN figures USING (selection)
WHERE year(date) = latest GROUP BY selection, source

-- permits_per_capita: reference result in DuckDB SQL over the feed tables registered as views.
WITH cleaned AS (
    SELECT file_name, line_no, line, replace(regexp_replace(line, '\r$', ''), '     ', '') AS text
    FROM permit_lines
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS rn
    FROM cleaned
    WHERE trim(text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
),
headers AS (
    SELECT t.file_name, b.line_no AS header_end,
           string_split(t.text, ',') || [''] AS top,
           string_split(b.text, ',') AS bottom
    FROM ranked t JOIN ranked b ON t.file_name = b.file_name AND t.rn = 1 AND b.rn = 2
),
data_lines AS (
    SELECT r.file_name, r.line_no, r.text, string_split(r.text, ',') AS fields,
           list_transform(
               range(1, greatest(len(h.bottom), len(h.top)) + 1),
               lambda i: CASE WHEN i <= len(h.bottom) AND i <= len(h.top)
                         THEN trim(h.bottom[i] || ' ' || h.top[i], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END
           ) AS names,
           len(h.bottom) AS header_fields
    FROM ranked r JOIN headers h ON r.file_name = h.file_name
    WHERE r.rn > 2
),
permit_rows AS (
    SELECT file_name, line_no,
           CASE trim(fields[3], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) WHEN '19380' THEN '19430' WHEN '31100' THEN '31080' WHEN '39140' THEN '39150' WHEN '42060' THEN '42200' ELSE trim(fields[3], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS geo_id,
           fields[5] AS geo_name,
           CASE WHEN regexp_matches(trim(fields[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^\d{4}(0[1-9]|1[0-2])$')
                THEN make_date(CAST(substr(trim(fields[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 1, 4) AS INTEGER), CAST(substr(trim(fields[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 5, 2) AS INTEGER), 1) END AS month,
           CASE WHEN regexp_matches(trim(fields[list_position(names, 'Units 1-unit rep')], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?\d+$') THEN TRY_CAST(trim(fields[list_position(names, 'Units 1-unit rep')], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) END AS permit_1unit,
           CASE WHEN regexp_matches(trim(fields[list_position(names, 'Units 2-units rep')], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?\d+$') THEN TRY_CAST(trim(fields[list_position(names, 'Units 2-units rep')], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) END AS permit_2unit,
           CASE WHEN regexp_matches(trim(fields[list_position(names, 'Units 3-4 units rep')], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?\d+$') THEN TRY_CAST(trim(fields[list_position(names, 'Units 3-4 units rep')], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) END AS permit_3to4unit,
           CASE WHEN regexp_matches(trim(fields[list_position(names, 'Units 5+ units rep')], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?\d+$') THEN TRY_CAST(trim(fields[list_position(names, 'Units 5+ units rep')], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) END AS permit_5plus
    FROM data_lines
),
building_permits AS (
    SELECT geo_id, geo_name, month, permit_1unit, permit_2unit, permit_3to4unit, permit_5plus
    FROM permit_rows
    WHERE regexp_matches(file_name, '^ma(1[4-9]|20)(0[1-9]|1[0-2])c\.txt$')
),
permits_by_year AS (
    SELECT geo_id, CAST(year(month) AS INTEGER) AS year,
           arg_min(geo_name, (month, geo_name)) AS geo_name,
           count(DISTINCT month) AS months,
           CAST(sum(permit_1unit) AS BIGINT) AS permit_1unit,
           CAST(sum(permit_2unit) AS BIGINT) AS permit_2unit,
           CAST(sum(permit_3to4unit) AS BIGINT) AS permit_3to4unit,
           CAST(sum(permit_5plus) AS BIGINT) AS permit_5plus
    FROM building_permits
    GROUP BY geo_id, year(month)
),
enrich AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY StdGeographyID ORDER BY OBJECTID,
               ID, StdGeographyName, StdGeographyLevel, TOTPOP_CY, TOTHU_CY) AS k
        FROM geo_enrichment
        WHERE StdGeographyID IS NOT NULL
    ) WHERE k = 1
),
population AS (
    SELECT CASE StdGeographyID WHEN '102001' THEN '99999' ELSE StdGeographyID END AS geo_id,
           StdGeographyName AS geo_name, year, population
    FROM (
        SELECT StdGeographyID, StdGeographyName, 2010 AS year, TSPOP10_CY AS population FROM enrich
        UNION ALL SELECT StdGeographyID, StdGeographyName, 2011, TSPOP11_CY FROM enrich
        UNION ALL SELECT StdGeographyID, StdGeographyName, 2012, TSPOP12_CY FROM enrich
        UNION ALL SELECT StdGeographyID, StdGeographyName, 2013, TSPOP13_CY FROM enrich
        UNION ALL SELECT StdGeographyID, StdGeographyName, 2014, TSPOP14_CY FROM enrich
        UNION ALL SELECT StdGeographyID, StdGeographyName, 2015, TSPOP15_CY FROM enrich
        UNION ALL SELECT StdGeographyID, StdGeographyName, 2016, TSPOP16_CY FROM enrich
        UNION ALL SELECT StdGeographyID, StdGeographyName, 2017, TSPOP17_CY FROM enrich
        UNION ALL SELECT StdGeographyID, StdGeographyName, 2018, TSPOP18_CY FROM enrich
        UNION ALL SELECT StdGeographyID, StdGeographyName, 2019, TSPOP19_CY FROM enrich
        UNION ALL SELECT StdGeographyID, StdGeographyName, 2020, TOTPOP_CY FROM enrich
    )
),
units AS (
    SELECT geo_id, year,
           CASE WHEN coalesce(permit_1unit, permit_2unit, permit_3to4unit, permit_5plus) IS NULL THEN NULL
                ELSE coalesce(permit_1unit, 0) + coalesce(permit_2unit, 0) + coalesce(permit_3to4unit, 0) + coalesce(permit_5plus, 0) END AS units
    FROM permits_by_year WHERE year BETWEEN 2014 AND 2020
)
SELECT u.geo_id, u.year, CAST(u.units AS BIGINT) AS units, p.population,
       CASE WHEN p.population = 0 THEN NULL ELSE CAST(u.units AS DOUBLE) * 1000 / p.population END AS per_thousand
FROM units u JOIN population p ON u.geo_id = p.geo_id AND u.year = p.year

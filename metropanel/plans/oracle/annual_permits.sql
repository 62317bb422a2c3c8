-- annual_permits: reference result in DuckDB SQL over the feed tables registered as views.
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
           trim(fields[3], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS geo_id,
           fields[5] AS geo_name,
           CASE WHEN regexp_matches(trim(fields[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^\d{4}(0[1-9]|1[0-2])$')
                THEN make_date(CAST(substr(trim(fields[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 1, 4) AS INTEGER), CAST(substr(trim(fields[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 5, 2) AS INTEGER), 1) END AS month,
           CASE WHEN regexp_matches(trim(fields[list_position(names, 'Units 1-unit rep')], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?\d+$') THEN TRY_CAST(trim(fields[list_position(names, 'Units 1-unit rep')], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) END AS permit_1unit,
           CASE WHEN regexp_matches(trim(fields[list_position(names, 'Units 2-units rep')], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?\d+$') THEN TRY_CAST(trim(fields[list_position(names, 'Units 2-units rep')], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) END AS permit_2unit,
           CASE WHEN regexp_matches(trim(fields[list_position(names, 'Units 3-4 units rep')], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?\d+$') THEN TRY_CAST(trim(fields[list_position(names, 'Units 3-4 units rep')], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) END AS permit_3to4unit,
           CASE WHEN regexp_matches(trim(fields[list_position(names, 'Units 5+ units rep')], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?\d+$') THEN TRY_CAST(trim(fields[list_position(names, 'Units 5+ units rep')], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) END AS permit_5plus
    FROM data_lines
)
SELECT geo_id, geo_name, CAST(substr(file_name, 3, 4) AS INTEGER) AS year,
       permit_1unit, permit_2unit, permit_3to4unit, permit_5plus
FROM permit_rows WHERE regexp_matches(file_name, '^ma(200[3-9]|201[0-9])a\.txt$')
UNION ALL
SELECT geo_id, arg_min(geo_name, (month, geo_name)), 2020,
       CAST(sum(permit_1unit) AS BIGINT), CAST(sum(permit_2unit) AS BIGINT),
       CAST(sum(permit_3to4unit) AS BIGINT), CAST(sum(permit_5plus) AS BIGINT)
FROM permit_rows WHERE regexp_matches(file_name, '^ma20(0[1-9]|1[0-2])c\.txt$')
GROUP BY geo_id

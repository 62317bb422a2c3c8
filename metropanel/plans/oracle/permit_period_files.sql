-- permit_period_files: reference result in DuckDB SQL over the feed tables registered as views.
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
expected AS (
    SELECT printf('ma%02d%02dc.txt', year(m) % 100, month(m)) AS file_name, 'monthly' AS period_type, CAST(m AS DATE) AS period
    FROM (SELECT unnest(generate_series(DATE '2014-01-01', DATE '2020-12-01', INTERVAL 1 MONTH)) AS m)
    UNION ALL
    SELECT printf('ma%da.txt', y), 'annual', make_date(CAST(y AS INTEGER), 1, 1)
    FROM (SELECT unnest(range(2003, 2020)) AS y)
)
SELECT e.file_name, e.period_type, e.period,
       e.file_name IN (SELECT file_name FROM permit_lines) AS present,
       (SELECT count(*) FROM data_lines d WHERE d.file_name = e.file_name) AS data_lines
FROM expected e

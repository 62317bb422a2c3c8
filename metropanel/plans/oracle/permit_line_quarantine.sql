-- permit_line_quarantine: reference result in DuckDB SQL over the feed tables registered as views.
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
flagged AS (
    SELECT file_name, line_no,
           CASE WHEN len(fields) <> header_fields THEN 'field_count'
                WHEN len(list_filter(
                    list_transform(range(1, len(names) + 1), lambda i: CASE WHEN starts_with(names[i], 'Units')
                        AND (fields[i] IS NULL OR NOT regexp_matches(trim(fields[i], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?\d+$')) THEN 1 END),
                    lambda x: x IS NOT NULL)) > 0 THEN 'bad_count'
                WHEN row_number() OVER (PARTITION BY file_name, text ORDER BY line_no) > 1 THEN 'repeated'
           END AS reason
    FROM data_lines
)
SELECT * FROM flagged WHERE reason IS NOT NULL

-- labor_conflicts: reference result in DuckDB SQL over the feed tables registered as views.
WITH parsed AS (
    SELECT trim(series_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS series_id,
           CASE WHEN regexp_matches(trim(year, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?\d+$') THEN TRY_CAST(trim(year, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) END AS year,
           trim(period, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS period,
           trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS value,
           NULLIF(trim(footnote_codes, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS footnote_codes,
           (value IS NULL OR footnote_codes IS NULL) AS short
    FROM labor_metro
)
SELECT series_id, year, period, count(*) AS rows, count(DISTINCT value) AS distinct_values,
       count(DISTINCT value) > 1 AS conflict
FROM parsed GROUP BY series_id, year, period HAVING count(*) >= 2

-- labor_measure_panel: reference result in DuckDB SQL over the feed tables registered as views.
WITH parsed AS (
    SELECT trim(series_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS series_id,
           CASE WHEN regexp_matches(trim(year, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?\d+$') THEN TRY_CAST(trim(year, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) END AS year,
           trim(period, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS period,
           trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS value,
           NULLIF(trim(footnote_codes, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS footnote_codes,
           (value IS NULL OR footnote_codes IS NULL) AS short
    FROM labor_metro
),
measure_panel AS (
    SELECT substr(series_id, 8, 5) AS area_code, substr(series_id, 3, 1) AS adjusted,
           make_date(year, CAST(substr(period, 2, 2) AS INTEGER), 1) AS month,
           max(CASE WHEN right(series_id, 2) = '03' THEN CASE WHEN regexp_matches(value, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(value AS DOUBLE) END END) AS rate,
           max(CASE WHEN right(series_id, 2) = '04' THEN CASE WHEN regexp_matches(value, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(value AS DOUBLE) END END) AS unemployed,
           max(CASE WHEN right(series_id, 2) = '05' THEN CASE WHEN regexp_matches(value, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(value AS DOUBLE) END END) AS employed,
           max(CASE WHEN right(series_id, 2) = '06' THEN CASE WHEN regexp_matches(value, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(value AS DOUBLE) END END) AS labor_force
    FROM parsed
    WHERE year IS NOT NULL AND regexp_matches(period, '^M(0[1-9]|1[0-2])$')
    GROUP BY 1, 2, 3
)
SELECT * FROM measure_panel

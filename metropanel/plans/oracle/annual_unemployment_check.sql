-- annual_unemployment_check: reference result in DuckDB SQL over the feed tables registered as views.
WITH parsed AS (
    SELECT trim(series_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS series_id,
           CASE WHEN regexp_matches(trim(year, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?\d+$') THEN TRY_CAST(trim(year, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) END AS year,
           trim(period, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS period,
           trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS value,
           NULLIF(trim(footnote_codes, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS footnote_codes,
           (value IS NULL OR footnote_codes IS NULL) AS short
    FROM labor_metro
),
rates AS (SELECT series_id, year, period, CASE WHEN regexp_matches(value, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(value AS DOUBLE) END AS num FROM parsed WHERE suffix(series_id, '03')),
annual AS (SELECT series_id, year, max(num) AS annual FROM rates WHERE period = 'M13' AND num IS NOT NULL GROUP BY 1, 2),
monthly AS (
    SELECT series_id, year, avg(num) AS monthly_mean, count(DISTINCT period) AS months
    FROM (SELECT DISTINCT series_id, year, period, num FROM rates WHERE regexp_matches(period, '^M(0[1-9]|1[0-2])$') AND num IS NOT NULL)
    GROUP BY 1, 2
)
SELECT a.series_id, a.year, a.annual, m.monthly_mean, coalesce(m.months, 0) AS months,
       a.annual - m.monthly_mean AS difference
FROM annual a LEFT JOIN monthly m ON a.series_id = m.series_id AND a.year IS NOT DISTINCT FROM m.year

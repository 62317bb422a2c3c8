-- national_rate_series: reference result in DuckDB SQL over the feed tables registered as views.
WITH national AS (
    SELECT '99999' AS geo_id,
           CAST(date_trunc('month', CAST(observation_date AS DATE)) AS DATE) AS month,
           round_even(UNRATE * 100, 0) / 100 AS unemployment_rate
    FROM labor_national
    WHERE regexp_matches(observation_date, '^\d{4}-\d{2}-\d{2}$')
      AND TRY_CAST(observation_date AS DATE) IS NOT NULL
)
SELECT * FROM national

-- labor_rates_stream: reference result in DuckDB SQL over the feed tables registered as views.
WITH markets AS (
    SELECT CAST(Geo_ID AS VARCHAR) AS geo_id,
           min(replace(Geo_Name, ' Metropolitan Statistical Area', '')) AS geo_name
    FROM market_list
    WHERE Geo_ID IS NOT NULL
    GROUP BY 1
),
parsed AS (
    SELECT trim(series_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS series_id,
           CASE WHEN regexp_matches(trim(year, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?\d+$') THEN TRY_CAST(trim(year, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) END AS year,
           trim(period, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS period,
           trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS value,
           NULLIF(trim(footnote_codes, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS footnote_codes,
           (value IS NULL OR footnote_codes IS NULL) AS short
    FROM labor_metro
),
national AS (
    SELECT '99999' AS geo_id,
           CAST(date_trunc('month', CAST(observation_date AS DATE)) AS DATE) AS month,
           round_even(UNRATE * 100, 0) / 100 AS unemployment_rate
    FROM labor_national
    WHERE regexp_matches(observation_date, '^\d{4}-\d{2}-\d{2}$')
      AND TRY_CAST(observation_date AS DATE) IS NOT NULL
),
metro AS (
    SELECT CASE substr(series_id, 8, 5) WHEN '70750' THEN '12620' WHEN '70900' THEN '12700' WHEN '71050' THEN '12740' WHEN '71350' THEN '13540' WHEN '71500' THEN '13620' WHEN '71650' THEN '14460' WHEN '71950' THEN '14860' WHEN '72400' THEN '15540' WHEN '72700' THEN '18180' WHEN '19380' THEN '19430' WHEN '73450' THEN '25540' WHEN '73750' THEN '28300' WHEN '73900' THEN '29060' WHEN '74350' THEN '30100' WHEN '74650' THEN '30340' WHEN '74950' THEN '31700' WHEN '75700' THEN '35300' WHEN '76450' THEN '35980' WHEN '36860' THEN '36837' WHEN '76600' THEN '38340' WHEN '76750' THEN '38860' WHEN '39140' THEN '39150' WHEN '77200' THEN '39300' WHEN '77650' THEN '40860' WHEN '78100' THEN '44140' WHEN '78400' THEN '45860' WHEN '78500' THEN '47240' WHEN '11680' THEN '49060' WHEN '79600' THEN '49340' ELSE substr(series_id, 8, 5) END AS geo_id,
           make_date(year, CAST(substr(period, 2, 2) AS INTEGER), 1) AS month,
           CASE WHEN regexp_matches(value, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(value AS DOUBLE) END AS unemployment_rate
    FROM parsed
    WHERE substr(series_id, 3, 1) = 'U' AND suffix(series_id, '03') AND year >= 2012 AND regexp_matches(period, '^M(0[1-9]|1[0-2])$')
),
unemployment_panel AS (
    SELECT r.geo_id, m.geo_name, r.month, r.unemployment_rate
    FROM (SELECT * FROM metro UNION ALL SELECT * FROM national) r
    JOIN markets m ON r.geo_id = m.geo_id
)
SELECT * FROM unemployment_panel

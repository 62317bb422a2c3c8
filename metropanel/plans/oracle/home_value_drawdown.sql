-- home_value_drawdown: reference result in DuckDB SQL over the feed tables registered as views.
WITH markets AS (
    SELECT CAST(Geo_ID AS VARCHAR) AS geo_id,
           min(replace(Geo_Name, ' Metropolitan Statistical Area', '')) AS geo_name
    FROM market_list
    WHERE Geo_ID IS NOT NULL
    GROUP BY 1
),
crosswalk AS (
    SELECT DISTINCT Geo_ID AS geo_id, Zillow_Id AS region_key
    FROM region_crosswalk
    WHERE Geo_ID IS NOT NULL AND Zillow_Id IS NOT NULL
),
home_long AS (
    SELECT RegionID, RegionName,
           make_date(CAST(substr(col, 2, 4) AS INTEGER), CAST(substr(col, 7, 2) AS INTEGER), 1) AS month,
           CAST(value AS DOUBLE) AS value
    FROM home_values UNPIVOT INCLUDE NULLS (value FOR col IN (COLUMNS('^m\d{4}_\d{2}_\d{2}$')))
),
rent_long AS (
    SELECT RegionID, RegionName,
           make_date(CAST(substr(col, 2, 4) AS INTEGER), CAST(substr(col, 7, 2) AS INTEGER), 1) AS month,
           CAST(value AS DOUBLE) AS value
    FROM rent_index UNPIVOT INCLUDE NULLS (value FOR col IN (COLUMNS('^m\d{4}_\d{2}$')))
),
housing_panel AS (
    SELECT h.geo_id, h.geo_name, h.month, h.home_value, r.average_rent
    FROM (
        SELECT c.geo_id, l.RegionName AS geo_name, l.month, l.value AS home_value
        FROM home_long l JOIN crosswalk c ON CAST(l.RegionID AS VARCHAR) = c.region_key
        WHERE c.geo_id IN (SELECT geo_id FROM markets) AND year(l.month) >= 2014
    ) h
    LEFT JOIN (
        SELECT c.geo_id, l.month, l.value AS average_rent
        FROM rent_long l JOIN crosswalk c ON CAST(l.RegionID AS VARCHAR) = c.region_key
        WHERE c.geo_id IN (SELECT geo_id FROM markets)
    ) r ON h.geo_id = r.geo_id AND h.month = r.month
),
vals AS (
    SELECT geo_id, month, avg(home_value) AS value FROM housing_panel GROUP BY geo_id, month HAVING avg(home_value) IS NOT NULL
),
pairs AS (
    SELECT t.geo_id, p.month AS peak_month, t.month AS trough_month, (p.value - t.value) / p.value AS fall
    FROM vals t JOIN vals p ON t.geo_id = p.geo_id AND p.month <= t.month
),
best AS (
    SELECT geo_id, arg_max(fall, (fall, -epoch(trough_month), -epoch(peak_month))) AS fall,
           arg_max(peak_month, (fall, -epoch(trough_month), -epoch(peak_month))) AS peak_month,
           arg_max(trough_month, (fall, -epoch(trough_month), -epoch(peak_month))) AS trough_month
    FROM pairs GROUP BY geo_id
)
SELECT b.geo_id, greatest(b.fall, 0.0) AS drawdown,
       CASE WHEN b.fall > 0 THEN b.peak_month END AS peak_month,
       CASE WHEN b.fall > 0 THEN b.trough_month END AS trough_month
FROM best b JOIN (SELECT geo_id FROM vals GROUP BY geo_id HAVING count(*) >= 2) n ON b.geo_id = n.geo_id

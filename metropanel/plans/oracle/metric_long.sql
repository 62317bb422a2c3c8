-- metric_long: reference result in DuckDB SQL over the feed tables registered as views.
WITH home_long AS (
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
)
SELECT 'home_value' AS metric, RegionID AS region_id, RegionName AS region_name, month, value FROM home_long
UNION ALL
SELECT 'average_rent', RegionID, RegionName, month, value FROM rent_long

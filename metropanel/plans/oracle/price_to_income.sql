-- price_to_income: reference result in DuckDB SQL over the feed tables registered as views.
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
enrich AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY StdGeographyID ORDER BY OBJECTID,
               ID, StdGeographyName, StdGeographyLevel, TOTPOP_CY, TOTHU_CY) AS k
        FROM geo_enrichment
        WHERE StdGeographyID IS NOT NULL
    ) WHERE k = 1
),
attributes AS (
    SELECT m.geo_id, e.MEDHINC_CY AS median_income
    FROM markets m JOIN enrich e ON e.StdGeographyID = m.geo_id WHERE m.geo_id <> '99999'
    UNION ALL
    SELECT '99999', MEDHINC_CY FROM enrich WHERE StdGeographyID = '102001'
),
monthly AS (
    SELECT geo_id, month, avg(home_value) AS value FROM housing_panel GROUP BY geo_id, month HAVING avg(home_value) IS NOT NULL
),
newest AS (SELECT geo_id, max(month) AS month, arg_max(value, month) AS home_value FROM monthly GROUP BY geo_id)
SELECT n.geo_id, n.month, n.home_value, a.median_income,
       CASE WHEN a.median_income IS NULL OR a.median_income = 0 THEN NULL ELSE n.home_value / a.median_income END AS price_to_income
FROM newest n JOIN attributes a ON n.geo_id = a.geo_id

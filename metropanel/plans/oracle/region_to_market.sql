-- region_to_market: reference result in DuckDB SQL over the feed tables registered as views.
WITH crosswalk AS (
    SELECT DISTINCT Geo_ID AS geo_id, Zillow_Id AS region_key
    FROM region_crosswalk
    WHERE Geo_ID IS NOT NULL AND Zillow_Id IS NOT NULL
),
regions AS (
    SELECT 'home_value' AS metric, RegionID AS region_id, min(RegionName) AS region_name FROM home_values GROUP BY RegionID
    UNION ALL
    SELECT 'average_rent', RegionID, min(RegionName) FROM rent_index GROUP BY RegionID
)
SELECT r.metric, r.region_id, r.region_name, min(c.geo_id) AS geo_id, min(c.geo_id) IS NOT NULL AS mapped,
       count(DISTINCT c.geo_id) AS candidates
FROM regions r LEFT JOIN crosswalk c ON CAST(r.region_id AS VARCHAR) = c.region_key
GROUP BY r.metric, r.region_id, r.region_name

-- housing_unlisted_regions: reference result in DuckDB SQL over the feed tables registered as views.
WITH crosswalk AS (
    SELECT DISTINCT Geo_ID AS geo_id, Zillow_Id AS region_key
    FROM region_crosswalk
    WHERE Geo_ID IS NOT NULL AND Zillow_Id IS NOT NULL
)
SELECT h.RegionID AS region_id, c.geo_id, min(h.RegionName) AS region_name
FROM home_values h JOIN crosswalk c ON CAST(h.RegionID AS VARCHAR) = c.region_key
WHERE c.geo_id NOT IN (SELECT CAST(Geo_ID AS VARCHAR) FROM market_list WHERE Geo_ID IS NOT NULL)
GROUP BY h.RegionID, c.geo_id

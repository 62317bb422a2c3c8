-- crosswalk_conflicts: reference result in DuckDB SQL over the feed tables registered as views.
WITH crosswalk AS (
    SELECT DISTINCT Geo_ID AS geo_id, Zillow_Id AS region_key
    FROM region_crosswalk
    WHERE Geo_ID IS NOT NULL AND Zillow_Id IS NOT NULL
)
SELECT 'region' AS side, region_key AS id, count(DISTINCT geo_id) AS partners
FROM crosswalk GROUP BY region_key HAVING count(DISTINCT geo_id) >= 2
UNION ALL
SELECT 'market', geo_id, count(DISTINCT region_key)
FROM crosswalk GROUP BY geo_id HAVING count(DISTINCT region_key) >= 2

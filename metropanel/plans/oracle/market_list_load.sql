-- market_list_load: reference result in DuckDB SQL over the feed tables registered as views.
WITH markets AS (
    SELECT CAST(Geo_ID AS VARCHAR) AS geo_id,
           min(replace(Geo_Name, ' Metropolitan Statistical Area', '')) AS geo_name
    FROM market_list
    WHERE Geo_ID IS NOT NULL
    GROUP BY 1
)
SELECT geo_id, geo_name FROM markets

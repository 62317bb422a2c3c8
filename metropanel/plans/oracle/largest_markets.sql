-- largest_markets: reference result in DuckDB SQL over the feed tables registered as views.
WITH markets AS (
    SELECT CAST(Geo_ID AS VARCHAR) AS geo_id,
           min(replace(Geo_Name, ' Metropolitan Statistical Area', '')) AS geo_name
    FROM market_list
    WHERE Geo_ID IS NOT NULL
    GROUP BY 1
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
    SELECT m.geo_id, m.geo_name, e.TOTPOP_CY AS population, e.TOTHU_CY AS housing_units,
           e.OWNER_CY AS owners, e.RENTER_CY AS renters, e.VACANT_CY AS vacant,
           e.POPGRW10CY AS population_growth, e.UNEMPRT_CY AS unemployment_rate, e.MEDHINC_CY AS median_income
    FROM markets m JOIN enrich e ON e.StdGeographyID = m.geo_id
    WHERE m.geo_id <> '99999'
    UNION ALL
    SELECT '99999', 'United States', TOTPOP_CY, TOTHU_CY, OWNER_CY, RENTER_CY, VACANT_CY,
           POPGRW10CY, UNEMPRT_CY, MEDHINC_CY
    FROM enrich WHERE StdGeographyID = '102001'
)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY population DESC, geo_id) AS INTEGER) AS rank, geo_id, geo_name, population
    FROM attributes WHERE geo_id <> '99999' AND population IS NOT NULL
) WHERE rank <= 20

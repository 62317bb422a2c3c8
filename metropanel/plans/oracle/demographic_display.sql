-- demographic_display: reference result in DuckDB SQL over the feed tables registered as views.
WITH enrich AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY StdGeographyID ORDER BY OBJECTID,
               ID, StdGeographyName, StdGeographyLevel, TOTPOP_CY, TOTHU_CY) AS k
        FROM geo_enrichment
        WHERE StdGeographyID IS NOT NULL
    ) WHERE k = 1
),
mult AS (
    SELECT Geo_ID AS geo_id, min(Unemployment_multiplier) AS multiplier
    FROM unemployment_multiplier WHERE Geo_Type = 'US.CBSA' AND Unemployment_multiplier IS NOT NULL GROUP BY 1
),
profile AS (
    SELECT e.StdGeographyID AS geo_id, e.StdGeographyName AS geo_name, e.TOTPOP_CY AS population,
           e.TOTHU_CY AS housing_units, e.POPGRW10CY AS population_growth,
           floor(e.UNEMPRT_CY * m.multiplier * 10) / 10 AS unemployment_rate,
           e.MEDHINC_CY AS median_income,
           CASE WHEN e.TOTHU_CY = 0 THEN NULL ELSE round_even(CAST(e.OWNER_CY AS DOUBLE) / e.TOTHU_CY * 100 * 100, 0) / 100 END AS owner_rate,
           CASE WHEN e.TOTHU_CY = 0 THEN NULL ELSE round_even(CAST(e.RENTER_CY AS DOUBLE) / e.TOTHU_CY * 100 * 100, 0) / 100 END AS renter_rate,
           CASE WHEN e.TOTHU_CY = 0 THEN NULL ELSE round_even(CAST(e.VACANT_CY AS DOUBLE) / e.TOTHU_CY * 100 * 100, 0) / 100 END AS vacancy_rate
    FROM (SELECT * FROM enrich) e LEFT JOIN mult m ON e.StdGeographyID = m.geo_id
    WHERE e.StdGeographyLevel = 'US.CBSA'
)
SELECT geo_id, geo_name, CAST(population AS VARCHAR) AS population, CAST(housing_units AS VARCHAR) AS housing_units,
       CASE WHEN population_growth IS NOT NULL AND NOT isnan(population_growth) THEN CAST(population_growth AS VARCHAR) || '%' END AS population_growth,
       CASE WHEN unemployment_rate IS NOT NULL AND NOT isnan(unemployment_rate) THEN CAST(unemployment_rate AS VARCHAR) || '%' END AS unemployment_rate,
       CASE WHEN median_income IS NOT NULL THEN '$' || format('{:,}', CAST(round_even(median_income, 0) AS BIGINT)) END AS median_income,
       CASE WHEN owner_rate IS NOT NULL AND NOT isnan(owner_rate) THEN CAST(owner_rate AS VARCHAR) || '%' END AS owner_rate,
       CASE WHEN renter_rate IS NOT NULL AND NOT isnan(renter_rate) THEN CAST(renter_rate AS VARCHAR) || '%' END AS renter_rate,
       CASE WHEN vacancy_rate IS NOT NULL AND NOT isnan(vacancy_rate) THEN CAST(vacancy_rate AS VARCHAR) || '%' END AS vacancy_rate
FROM profile

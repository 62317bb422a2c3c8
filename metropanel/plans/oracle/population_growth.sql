-- population_growth: reference result in DuckDB SQL over the feed tables registered as views.
WITH enrich AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY StdGeographyID ORDER BY OBJECTID,
               ID, StdGeographyName, StdGeographyLevel, TOTPOP_CY, TOTHU_CY) AS k
        FROM geo_enrichment
        WHERE StdGeographyID IS NOT NULL
    ) WHERE k = 1
),
population AS (
    SELECT CASE StdGeographyID WHEN '102001' THEN '99999' ELSE StdGeographyID END AS geo_id,
           StdGeographyName AS geo_name, year, population
    FROM (
        SELECT StdGeographyID, StdGeographyName, 2010 AS year, TSPOP10_CY AS population FROM enrich
        UNION ALL SELECT StdGeographyID, StdGeographyName, 2011, TSPOP11_CY FROM enrich
        UNION ALL SELECT StdGeographyID, StdGeographyName, 2012, TSPOP12_CY FROM enrich
        UNION ALL SELECT StdGeographyID, StdGeographyName, 2013, TSPOP13_CY FROM enrich
        UNION ALL SELECT StdGeographyID, StdGeographyName, 2014, TSPOP14_CY FROM enrich
        UNION ALL SELECT StdGeographyID, StdGeographyName, 2015, TSPOP15_CY FROM enrich
        UNION ALL SELECT StdGeographyID, StdGeographyName, 2016, TSPOP16_CY FROM enrich
        UNION ALL SELECT StdGeographyID, StdGeographyName, 2017, TSPOP17_CY FROM enrich
        UNION ALL SELECT StdGeographyID, StdGeographyName, 2018, TSPOP18_CY FROM enrich
        UNION ALL SELECT StdGeographyID, StdGeographyName, 2019, TSPOP19_CY FROM enrich
        UNION ALL SELECT StdGeographyID, StdGeographyName, 2020, TOTPOP_CY FROM enrich
    )
)
SELECT c.geo_id, c.year,
       CASE WHEN p.population IS NULL OR c.population IS NULL OR p.population = 0 THEN NULL
            ELSE CAST(c.population AS DOUBLE) / p.population - 1 END AS growth,
       c.population - p.population AS change
FROM population c LEFT JOIN population p ON c.geo_id = p.geo_id AND p.year = c.year - 1
WHERE c.year BETWEEN 2011 AND 2020

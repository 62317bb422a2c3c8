-- market_feed_coverage: reference result in DuckDB SQL over the feed tables registered as views.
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
parsed AS (
    SELECT trim(series_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS series_id,
           CASE WHEN regexp_matches(trim(year, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?\d+$') THEN TRY_CAST(trim(year, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) END AS year,
           trim(period, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS period,
           trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS value,
           NULLIF(trim(footnote_codes, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS footnote_codes,
           (value IS NULL OR footnote_codes IS NULL) AS short
    FROM labor_metro
),
cleaned AS (
    SELECT file_name, line_no, line, replace(regexp_replace(line, '\r$', ''), '     ', '') AS text
    FROM permit_lines
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS rn
    FROM cleaned
    WHERE trim(text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
),
headers AS (
    SELECT t.file_name, b.line_no AS header_end,
           string_split(t.text, ',') || [''] AS top,
           string_split(b.text, ',') AS bottom
    FROM ranked t JOIN ranked b ON t.file_name = b.file_name AND t.rn = 1 AND b.rn = 2
),
data_lines AS (
    SELECT r.file_name, r.line_no, r.text, string_split(r.text, ',') AS fields,
           list_transform(
               range(1, greatest(len(h.bottom), len(h.top)) + 1),
               lambda i: CASE WHEN i <= len(h.bottom) AND i <= len(h.top)
                         THEN trim(h.bottom[i] || ' ' || h.top[i], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END
           ) AS names,
           len(h.bottom) AS header_fields
    FROM ranked r JOIN headers h ON r.file_name = h.file_name
    WHERE r.rn > 2
),
permit_rows AS (
    SELECT file_name, line_no,
           CASE trim(fields[3], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) WHEN '19380' THEN '19430' WHEN '31100' THEN '31080' WHEN '39140' THEN '39150' WHEN '42060' THEN '42200' ELSE trim(fields[3], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS geo_id,
           fields[5] AS geo_name,
           CASE WHEN regexp_matches(trim(fields[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^\d{4}(0[1-9]|1[0-2])$')
                THEN make_date(CAST(substr(trim(fields[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 1, 4) AS INTEGER), CAST(substr(trim(fields[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 5, 2) AS INTEGER), 1) END AS month,
           CASE WHEN regexp_matches(trim(fields[list_position(names, 'Units 1-unit rep')], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?\d+$') THEN TRY_CAST(trim(fields[list_position(names, 'Units 1-unit rep')], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) END AS permit_1unit,
           CASE WHEN regexp_matches(trim(fields[list_position(names, 'Units 2-units rep')], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?\d+$') THEN TRY_CAST(trim(fields[list_position(names, 'Units 2-units rep')], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) END AS permit_2unit,
           CASE WHEN regexp_matches(trim(fields[list_position(names, 'Units 3-4 units rep')], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?\d+$') THEN TRY_CAST(trim(fields[list_position(names, 'Units 3-4 units rep')], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) END AS permit_3to4unit,
           CASE WHEN regexp_matches(trim(fields[list_position(names, 'Units 5+ units rep')], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?\d+$') THEN TRY_CAST(trim(fields[list_position(names, 'Units 5+ units rep')], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) END AS permit_5plus
    FROM data_lines
),
building_permits AS (
    SELECT geo_id, geo_name, month, permit_1unit, permit_2unit, permit_3to4unit, permit_5plus
    FROM permit_rows
    WHERE regexp_matches(file_name, '^ma(1[4-9]|20)(0[1-9]|1[0-2])c\.txt$')
),
enrich AS (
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
),
typed AS (
    SELECT table_id, parent_metro_region_metro_code, parent_metro_region, last_updated,
           CASE CAST(table_id AS VARCHAR) WHEN '16984' THEN '16980' WHEN '19124' THEN '19100' WHEN '31084' THEN '31080' WHEN '41884' THEN '41860' WHEN '1400' THEN '99999' ELSE CAST(table_id AS VARCHAR) END AS geo_id,
           region_type,
           coalesce(parent_metro_region, 'United States') AS geo_name,
           CAST(date_trunc('month', d) AS DATE) AS month,
           CASE WHEN regexp_matches(median_sale_price, '^\$[0-9,]*[0-9][0-9,]*(\.[0-9]+)?K?$') THEN CAST(CAST(replace(replace(replace(median_sale_price, '$', ''), ',', ''), 'K', '') AS DECIMAL(30, 8)) * (CASE WHEN suffix(median_sale_price, 'K') THEN 1000 ELSE 1 END) AS DOUBLE) END AS median_sale_price,
           median_sale_price_mom, median_sale_price_yoy, median_dom, median_dom_mom, median_dom_yoy, new_listings, new_listings_mom, new_listings_yoy, price_drops, price_drops_mom, price_drops_yoy, months_of_supply, months_of_supply_mom, months_of_supply_yoy
    FROM (SELECT *, CASE WHEN regexp_matches(period_begin, '^\d{4}-\d{2}-\d{2}$') THEN CAST(TRY_STRPTIME(period_begin, '%Y-%m-%d') AS DATE) WHEN regexp_matches(period_begin, '^\d{1,2}/\d{1,2}/\d{4}$') THEN CAST(TRY_STRPTIME(period_begin, '%m/%d/%Y') AS DATE) WHEN regexp_matches(period_begin, '^\d{1,2}/\d{1,2}/\d{2}$') THEN CAST(TRY_STRPTIME(regexp_replace(period_begin, '/(\d{2})$', '/20\1'), '%m/%d/%Y') AS DATE) END AS d FROM sales_tracker)
    WHERE table_id IS NOT NULL AND d IS NOT NULL
),
home AS (SELECT DISTINCT c.geo_id FROM home_values h JOIN crosswalk c ON CAST(h.RegionID AS VARCHAR) = c.region_key),
rent AS (SELECT DISTINCT c.geo_id FROM rent_index h JOIN crosswalk c ON CAST(h.RegionID AS VARCHAR) = c.region_key),
labor AS (SELECT DISTINCT CASE substr(series_id, 8, 5) WHEN '70750' THEN '12620' WHEN '70900' THEN '12700' WHEN '71050' THEN '12740' WHEN '71350' THEN '13540' WHEN '71500' THEN '13620' WHEN '71650' THEN '14460' WHEN '71950' THEN '14860' WHEN '72400' THEN '15540' WHEN '72700' THEN '18180' WHEN '19380' THEN '19430' WHEN '73450' THEN '25540' WHEN '73750' THEN '28300' WHEN '73900' THEN '29060' WHEN '74350' THEN '30100' WHEN '74650' THEN '30340' WHEN '74950' THEN '31700' WHEN '75700' THEN '35300' WHEN '76450' THEN '35980' WHEN '36860' THEN '36837' WHEN '76600' THEN '38340' WHEN '76750' THEN '38860' WHEN '39140' THEN '39150' WHEN '77200' THEN '39300' WHEN '77650' THEN '40860' WHEN '78100' THEN '44140' WHEN '78400' THEN '45860' WHEN '78500' THEN '47240' WHEN '11680' THEN '49060' WHEN '79600' THEN '49340' ELSE substr(series_id, 8, 5) END AS geo_id FROM parsed),
flags AS (
    SELECT m.geo_id,
           m.geo_id IN (SELECT geo_id FROM home) AS in_home_values,
           m.geo_id IN (SELECT geo_id FROM rent) AS in_rent,
           m.geo_id IN (SELECT geo_id FROM labor WHERE geo_id IS NOT NULL) AS in_labor,
           m.geo_id IN (SELECT geo_id FROM building_permits WHERE geo_id IS NOT NULL) AS in_permits,
           m.geo_id IN (SELECT geo_id FROM population WHERE geo_id IS NOT NULL) AS in_population,
           m.geo_id IN (SELECT geo_id FROM typed) AS in_sales,
           m.geo_id IN (SELECT Geo_ID FROM unemployment_multiplier
                        WHERE Geo_Type = 'US.CBSA' AND Unemployment_multiplier IS NOT NULL AND Geo_ID IS NOT NULL) AS has_multiplier
    FROM markets m
)
SELECT geo_id, in_home_values, in_rent, in_labor, in_permits, in_population, in_sales, has_multiplier,
       CAST(in_home_values AS INTEGER) + CAST(in_rent AS INTEGER) + CAST(in_labor AS INTEGER)
       + CAST(in_permits AS INTEGER) + CAST(in_population AS INTEGER) + CAST(in_sales AS INTEGER) AS feeds
FROM flags

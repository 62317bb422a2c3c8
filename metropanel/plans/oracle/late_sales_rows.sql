-- late_sales_rows: reference result in DuckDB SQL over the feed tables registered as views.
WITH typed AS (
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
flagged AS (
    SELECT geo_id, month,
           last_updated > CAST(CAST(month + INTERVAL 1 MONTH AS DATE) AS TIMESTAMP) AT TIME ZONE 'UTC' + INTERVAL 180 DAY AS late
    FROM typed
)
SELECT geo_id, count(*) FILTER (WHERE late) AS late_rows, count(*) AS rows, min(month) FILTER (WHERE late) AS oldest_month
FROM flagged GROUP BY geo_id HAVING count(*) FILTER (WHERE late) > 0

-- national_comparison: reference result in DuckDB SQL over the feed tables registered as views.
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
current AS (
    SELECT * EXCLUDE (k) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY table_id, month
            ORDER BY last_updated DESC NULLS LAST, new_listings DESC NULLS LAST, median_dom DESC NULLS LAST,
                     parent_metro_region_metro_code DESC NULLS LAST, parent_metro_region DESC NULLS LAST,
                     region_type DESC NULLS LAST, median_sale_price DESC NULLS LAST,
                     median_sale_price_mom DESC NULLS LAST, median_sale_price_yoy DESC NULLS LAST, median_dom DESC NULLS LAST, median_dom_mom DESC NULLS LAST, median_dom_yoy DESC NULLS LAST, new_listings DESC NULLS LAST, new_listings_mom DESC NULLS LAST, new_listings_yoy DESC NULLS LAST, price_drops DESC NULLS LAST, price_drops_mom DESC NULLS LAST, price_drops_yoy DESC NULLS LAST, months_of_supply DESC NULLS LAST, months_of_supply_mom DESC NULLS LAST, months_of_supply_yoy DESC NULLS LAST) AS k
        FROM typed
    ) WHERE k = 1
),
names AS (
    SELECT geo_id,
           arg_max(parent_metro_region, month) FILTER (WHERE parent_metro_region IS NOT NULL) AS geo_name
    FROM current WHERE region_type = 'metro' GROUP BY geo_id
),
comparison AS (
    SELECT m.geo_id, nm.geo_name, m.month,
           CAST(row_number() OVER (PARTITION BY m.geo_id ORDER BY m.month DESC) AS INTEGER) AS position,
           m.median_sale_price AS market_median_sale_price, u.median_sale_price AS us_median_sale_price,
           round_even(m.months_of_supply * 100, 0) / 100 AS market_months_of_supply,
           round_even(u.months_of_supply * 100, 0) / 100 AS us_months_of_supply
    FROM current m
    JOIN current u ON u.geo_id = '99999' AND u.month = m.month
    LEFT JOIN names nm ON nm.geo_id = m.geo_id
    WHERE m.region_type = 'metro'
)
SELECT * FROM comparison

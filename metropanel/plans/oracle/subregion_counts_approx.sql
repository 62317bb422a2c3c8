-- subregion_counts_approx: reference result in DuckDB SQL over the feed tables registered as views.
SELECT parent_metro_region_metro_code AS parent_code, count(DISTINCT table_id) AS subregions, count(*) AS rows
FROM sales_tracker
WHERE region_type NOT IN ('metro', 'national') AND parent_metro_region_metro_code IS NOT NULL
GROUP BY 1

-- sales_quarantine: reference result in DuckDB SQL over the feed tables registered as views.
SELECT table_id, period_begin, reason FROM (
    SELECT table_id, period_begin,
           CASE WHEN table_id IS NULL THEN 'null_id'
                WHEN (CASE WHEN regexp_matches(period_begin, '^\d{4}-\d{2}-\d{2}$') THEN CAST(TRY_STRPTIME(period_begin, '%Y-%m-%d') AS DATE) WHEN regexp_matches(period_begin, '^\d{1,2}/\d{1,2}/\d{4}$') THEN CAST(TRY_STRPTIME(period_begin, '%m/%d/%Y') AS DATE) WHEN regexp_matches(period_begin, '^\d{1,2}/\d{1,2}/\d{2}$') THEN CAST(TRY_STRPTIME(regexp_replace(period_begin, '/(\d{2})$', '/20\1'), '%m/%d/%Y') AS DATE) END) IS NULL THEN 'bad_period'
                WHEN median_sale_price IS NOT NULL AND median_sale_price <> ''
                     AND NOT regexp_matches(median_sale_price, '^\$[0-9,]*[0-9][0-9,]*(\.[0-9]+)?K?$') THEN 'bad_price' END AS reason
    FROM sales_tracker
) WHERE reason IS NOT NULL

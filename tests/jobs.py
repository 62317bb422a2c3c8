"""Job functions by name, for the tests that run every job over a feed folder."""

from metropanel.plans import coverage, demographics, housing, labor, markets, permits, population, report, sales, trends
from metropanel.streaming import labor_rates, permit_lines, sales_revisions

JOBS = {
    "market_feed_coverage": coverage.market_feed_coverage_job,
    "unemployment_spread": labor.unemployment_spread_job,
    "sale_price_ratio": sales.sale_price_ratio_job,
    "rent_to_value": housing.rent_to_value_job,
    "home_value_growth": housing.home_value_growth_job,
    "top_markets_by_growth": housing.top_markets_by_growth_job,
    "population_growth": population.population_growth_job,
    "permits_per_capita": permits.permits_per_capita_job,
    "permit_annual_vs_monthly": permits.permit_annual_vs_monthly_job,
    "subregion_price_spread": sales.subregion_price_spread_job,
    "labor_conflicts": labor.labor_conflicts_job,
    "permits_rolling_12m": permits.permits_rolling_12m_job,
    "permit_mix_share": permits.permit_mix_share_job,
    "home_value_drawdown": housing.home_value_drawdown_job,
    "rent_affordability": housing.rent_affordability_job,
    "largest_markets": markets.largest_markets_job,
    "panel_gaps": trends.panel_gaps_job,
    "seasonal_adjustment_gap": labor.seasonal_adjustment_gap_job,
    "market_attributes": markets.market_attributes_job,
    "labor_measure_panel": labor.labor_measure_panel_job,
    "annual_unemployment_check": labor.annual_unemployment_check_job,
    "market_trends_by_year": trends.market_trends_by_year_job,
    "unmatched_markets": trends.unmatched_markets_job,
    "sales_change_check": sales.sales_change_check_job,
    "housing_unlisted_regions": housing.housing_unlisted_regions_job,
    "national_feed_rows": coverage.national_feed_rows_job,
    "labor_series_parse": labor.labor_series_parse_job,
    "national_rate_series": labor.national_rate_series_job,
    "permit_survey_parse": permits.permit_survey_parse_job,
    "labor_area_remap": labor.labor_area_remap_job,
    "permit_dedupe": permits.permit_dedupe_job,
    "sales_snapshot": sales.sales_snapshot_job,
    "market_name_latest": sales.market_name_latest_job,
    "permits_by_year": permits.permits_by_year_job,
    "price_drop_change_legacy": sales.price_drop_change_legacy_job,
    "sales_quarantine": sales.sales_quarantine_job,
    "permit_line_quarantine": permits.permit_line_quarantine_job,
    "sales_revisions_stream": sales_revisions.sales_revisions_stream_job,
    "permit_lines_stream": permit_lines.permit_lines_stream_job,
    "labor_rates_stream": labor_rates.labor_rates_stream_job,
    "late_sales_rows": sales.late_sales_rows_job,
    "subregion_counts_approx": sales.subregion_counts_job,
    "sale_price_quantiles_approx": sales.sale_price_quantiles_job,
    "permit_outliers": permits.permit_outliers_job,
    "market_list_load": markets.market_list_job,
    "housing_panel": housing.housing_panel_job,
    "unemployment_panel": labor.unemployment_panel_job,
    "building_permits_load": permits.building_permits_load_job,
    "population_load": population.population_load_job,
    "market_trends": trends.market_trends_job,
    "market_lookup": trends.market_lookup_job,
    "annual_permits": permits.annual_permits_job,
    "demographic_profile": demographics.demographic_profile_job,
    "demographic_display": demographics.demographic_display_job,
    "sales_feed_typed": sales.sales_feed_typed_job,
    "market_changes": sales.market_changes_job,
    "national_comparison": sales.national_comparison_job,
    "permit_period_files": permits.permit_period_files_job,
    "crosswalk_conflicts": housing.crosswalk_conflicts_job,
    "metric_long": housing.metric_long_job,
    "region_to_market": housing.region_to_market_job,
    "market_report": report.market_report_job,
    "rent_growth": housing.rent_growth_job,
    "price_to_income": housing.price_to_income_job,
    "market_snapshot": trends.market_snapshot_job,
}

"""Every job that SQL can state is compared with its result SQL, run by
DuckDB over the same tables: the regular test tables and the odd copy with
NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from lakestrata.plans import jobs
from lakestrata.plans import jobs_sql as S
from tests.conftest import assert_same_rows, duck_for, small_dirs

CASES = {
    "rental_extract": S.RENTAL_EXTRACT_SQL,
    "bronze_without_audit_columns": S.BRONZE_WITHOUT_AUDIT_COLUMNS_SQL,
    "layer_funnel": S.LAYER_FUNNEL_SQL,
    "gold_city_category_summary": S.GOLD_CITY_CATEGORY_SUMMARY_SQL,
    "gold_view": S.GOLD_TRANSACTIONS_SQL,
    "gold_partition_diff": S.GOLD_PARTITION_DIFF_SQL,
    "medallion_run_audit": S.MEDALLION_RUN_AUDIT_SQL,
    "date_range_profile": S.DATE_RANGE_PROFILE_SQL,
    "row_count": S.ROW_COUNT_SQL,
    "key_skew_profile": S.KEY_SKEW_PROFILE_SQL,
    "late_arrival_report": S.LATE_ARRIVAL_REPORT_SQL,
    "orphan_key_report": S.ORPHAN_KEY_REPORT_SQL,
    "payment_totals": S.PAYMENT_TOTALS_SQL,
    "large_payments_of_staff_two": S.LARGE_PAYMENTS_OF_STAFF_TWO_SQL,
    "payments_in_cents": S.PAYMENTS_IN_CENTS_SQL,
    "accounts_with_full_name": S.ACCOUNTS_WITH_FULL_NAME_SQL,
    "intake_contract_violations": S.INTAKE_CONTRACT_VIOLATIONS_SQL,
    "payment_dedup": S.PAYMENT_DEDUP_SQL,
    "daily_revenue": S.DAILY_REVENUE_SQL,
    "revenue_by_category": S.REVENUE_BY_CATEGORY_SQL,
    "customer_rental_summary": S.CUSTOMER_RENTAL_SUMMARY_SQL,
    "top_films_by_month": S.TOP_FILMS_BY_MONTH_SQL,
    "overdue_rentals": S.OVERDUE_RENTALS_SQL,
    "unpaid_rentals": S.UNPAID_RENTALS_SQL,
    "inventory_utilization": S.INVENTORY_UTILIZATION_SQL,
    "payment_reconciliation": S.PAYMENT_RECONCILIATION_SQL,
    "store_daily_summary": S.STORE_DAILY_SUMMARY_SQL,
    "film_peak_demand": S.FILM_PEAK_DEMAND_SQL,
    "films_rented_together": S.FILMS_RENTED_TOGETHER_SQL,
    "rental_return_punctuality": S.RENTAL_RETURN_PUNCTUALITY_SQL,
    "staff_monthly_performance": S.STAFF_MONTHLY_PERFORMANCE_SQL,
    "customer_churn_flags": S.CUSTOMER_CHURN_FLAGS_SQL,
    "payments_with_report_date": S.PAYMENTS_WITH_REPORT_DATE_SQL,
    "addresses_blank_to_null": S.ADDRESSES_BLANK_TO_NULL_SQL,
    "addresses_with_defaults": S.ADDRESSES_WITH_DEFAULTS_SQL,
    "accounts_with_warehouse_names": S.ACCOUNTS_WITH_WAREHOUSE_NAMES_SQL,
    "rentals_with_partition_date": S.RENTALS_WITH_PARTITION_DATE_SQL,
    "accounts_as_text": S.ACCOUNTS_AS_TEXT_SQL,
    "rental_geography": S.RENTAL_GEOGRAPHY_SQL,
    "rental_payments": S.RENTAL_PAYMENTS_SQL,
    "rental_films": S.RENTAL_FILMS_SQL,
    "film_category_names": S.FILM_CATEGORY_NAMES_SQL,
    "rental_account_address": S.RENTAL_ACCOUNT_ADDRESS_SQL,
    "rentals_in_lookback_window": S.RENTALS_IN_LOOKBACK_WINDOW_SQL,
    "accounts_with_consistent_flags": S.ACCOUNTS_WITH_CONSISTENT_FLAGS_SQL,
    "films_released_before": S.FILMS_RELEASED_BEFORE_SQL,
    "films_with_clean_titles": S.FILMS_WITH_CLEAN_TITLES_SQL,
    "films_with_long_length_text": S.FILMS_WITH_LONG_LENGTH_TEXT_SQL,
    "film_categories_without_horror": S.FILM_CATEGORIES_WITHOUT_HORROR_SQL,
    "gold_cities": S.GOLD_CITIES_SQL,
    "payments_of_june": S.PAYMENTS_OF_JUNE_SQL,
    "table_metadata_scan": S.TABLE_METADATA_SCAN_SQL,
    "column_null_profile": S.COLUMN_NULL_PROFILE_SQL,
    "catalog_inventory": S.CATALOG_INVENTORY_SQL,
    "table_create_or_replace": S.ACCOUNTS_SQL,
    "table_scan": S.ACCOUNTS_SQL,
    "table_snapshots": S.TABLE_SNAPSHOTS_SQL,
    "table_history": S.TABLE_HISTORY_SQL,
    "table_metadata_log": S.TABLE_METADATA_LOG_SQL,
}


@pytest.fixture(scope="module", params=small_dirs())
def source(request):
    return request.param, duck_for(request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_result_sql(spark, source, name):
    source_dir, con = source
    df = getattr(jobs, name)(spark, source_dir)
    assert_same_rows(df, con, CASES[name])


def test_daily_counts_ordered(spark, source):
    source_dir, con = source
    assert_same_rows(jobs.daily_counts(spark, source_dir), con, S.DAILY_COUNTS_SQL, ordered=True)

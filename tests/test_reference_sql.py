"""Each job against its reference SQL in DuckDB, on the regular and the odd tables."""

from __future__ import annotations

import os

import pytest

from layerkit.plans import companies, country, currency, customer_feed, customers, listing_facts, listings, profiles

from compare import assert_same, duck

CASES = [
    (country.dedup_country_rows, country.DISTINCT_COUNTRY_ROWS_SQL),
    (country.rename_country_columns, country.SILVER_COUNTRY_NAMES_SQL),
    (country.country_key_pad, country.PADDED_COUNTRY_KEY_SQL),
    (country.batch_date_label, country.BATCH_DATE_LABEL_SQL),
    (country.row_counts_per_batch, country.BATCH_ROW_COUNTS_SQL),
    (country.preview_rows, country.PREVIEW_ROWS_SQL),
    (country.sequence_key_dense, country.DENSE_SEQUENCE_KEY_SQL),
    (country.record_hash_rows, country.COUNTRY_RECORD_HASH_SQL),
    (country.require_columns, country.ALL_BRONZE_ROWS_SQL),
    (country.country_code_conflicts, country.COUNTRY_CODE_CONFLICTS_SQL),
    (country.country_batch_drift, country.COUNTRY_BATCH_DRIFT_SQL),
    (country.country_dimension_history, country.COUNTRY_DIMENSION_SQL),
    (country.append_batch, country.APPENDED_TWICE_SQL),
    (country.replace_table_batch, country.REPLACED_BATCH_SQL),
    (country.land_csv_export, country.LATEST_BATCH_ROWS_SQL),
    (country.landing_to_bronze, country.ALL_BRONZE_ROWS_SQL),
    (country.country_bronze_to_silver, country.SILVER_COUNTRIES_SQL),
    (country.country_silver_to_gold, country.SILVER_COUNTRIES_SQL),
    (currency.currency_json_to_bronze, currency.BRONZE_CURRENCIES_SQL),
    (currency.stamp_batch_time, currency.STAMPED_CURRENCIES_SQL),
    (currency.currency_dim_orphans, currency.CURRENCY_ORPHANS_SQL),
    (currency.currency_change_log, currency.CURRENCY_CHANGE_LOG_SQL),
    (listings.trim_symbols, listings.TRIMMED_SYMBOLS_SQL),
    (listings.split_caret_symbols, listings.CARET_SPLIT_SQL),
    (listings.screen_listings, listings.SCREENED_LISTINGS_SQL),
    (listings.screen_funnel_counts, listings.SCREEN_FUNNEL_SQL),
    (listings.listing_daily_diff, listings.LISTING_DAILY_DIFF_SQL),
    (listings.sector_backfill, listings.SECTOR_BACKFILL_SQL),
    (listings.sector_index_levels, listings.SECTOR_INDEX_SQL),
    (listings.sector_market_cap, listings.SECTOR_MARKET_CAP_SQL),
    (listing_facts.listing_fact_load, listing_facts.LISTING_FACTS_SQL),
    (profiles.lookup_with_retry_outcome, profiles.LOOKUP_OUTCOMES_SQL),
    (profiles.top_looked_up_symbols, profiles.TOP_LOOKED_UP_SQL),
    (profiles.fetch_error_rates, profiles.FETCH_ERROR_RATES_SQL),
    (profiles.lookup_backoff_audit, profiles.BACKOFF_AUDIT_SQL),
    (profiles.profile_field_union, profiles.FIELD_UNION_SQL),
    (customers.changed_rows, customers.CHANGED_CUSTOMER_ROWS_SQL),
    (customers.soft_delete_missing, customers.SOFT_DELETED_CUSTOMERS_SQL),
    (customers.stage_scd2_source, customers.STAGED_MERGE_SOURCE_SQL),
    (customers.customer_scd2_merge, customers.CUSTOMER_MERGE_SQL),
    (customer_feed.customer_change_feed, customer_feed.CUSTOMER_CHANGES_SQL),
    (customers.cosmetic_email_changes, customers.COSMETIC_EMAIL_SQL),
    (customers.scd2_integrity_report, customers.INTEGRITY_ISSUES_SQL),
    (customers.customer_as_of, customers.CUSTOMER_AS_OF_SQL),
    (customers.insert_rows_by_position, customers.INSERTED_BY_POSITION_SQL),
    (companies.new_or_changed_rows, companies.NEW_OR_CHANGED_SQL),
    (companies.expire_current_rows, companies.EXPIRED_COMPANY_ROWS_SQL),
    (companies.company_dim_day_partitions, companies.DAY_PARTITION_COUNTS_SQL),
    (companies.dimension_version_counts, companies.VERSION_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    base = os.path.join(data_root, folder)
    assert_same(job(spark, base), duck(base), sql)

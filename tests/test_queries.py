"""Test every query that can be expressed in SQL against its reference SQL."""

import pytest

from cartlake.plans.bronze import orders as order_steps
from cartlake.plans.bronze import sql as bronze_sql
from cartlake.plans.customers import behaviour, erasure, identity
from cartlake.plans.customers import sql as customers_sql
from cartlake.plans.finance import accounts, payments
from cartlake.plans.finance import sql as finance_sql
from cartlake.plans.incremental import customers as customer_tables
from cartlake.plans.incremental import orders as order_tables
from cartlake.plans.incremental import sql as incremental_sql
from cartlake.plans.quality import integrity, monitors, prices
from cartlake.plans.quality import sql as quality_sql
from cartlake.plans.sales import baskets, fulfilment, products, revenue
from cartlake.plans.sales import sql as sales_sql
from cartlake.plans.silver import jobs, orphans, previews, rejects
from cartlake.plans.silver import sql as silver_sql
from tests.support import assert_matches_sql, run_sql, write_feeds

SQL_BY_REPORT = {
    order_steps.enrich_orders: bronze_sql.ENRICHED_ORDERS,
    previews.dedupe_by_key: silver_sql.DEDUPLICATED_ORDERS,
    previews.failed_value_checks: silver_sql.FAILED_CHECKS,
    previews.text_standardization: silver_sql.SPELLING_CHANGES,
    monitors.partition_counts: quality_sql.ROWS_PER_DAY,
    monitors.partition_calendar: quality_sql.DAILY_VOLUME_CHECKS,
    monitors.column_profile: quality_sql.COLUMN_PROFILES,
    monitors.vocabulary_mapping: quality_sql.SPELLINGS,
    monitors.payment_status_drift: quality_sql.STATUS_DRIFT,
    integrity.duplicate_key_report: quality_sql.DUPLICATE_IDS,
    integrity.orphan_references: quality_sql.ORPHAN_KEYS,
    integrity.valid_references: quality_sql.ORDERS_WITH_KNOWN_PARENTS,
    integrity.code_collisions: quality_sql.DUPLICATE_CODES,
    integrity.code_collision_members: quality_sql.RECORDS_WITH_DUPLICATE_CODES,
    integrity.date_sequence_violations: quality_sql.DATE_VIOLATIONS,
    prices.markup_price_check: quality_sql.MARKUP_CHECKS,
    prices.line_total_check: quality_sql.LINE_TOTAL_MISMATCHES,
    prices.order_price_as_of: quality_sql.PRICES_AS_OF_ORDER,
    prices.price_outliers: quality_sql.PRICE_OUTLIERS,
    accounts.order_fact: finance_sql.ORDER_FACTS,
    accounts.customer_ledger: finance_sql.LEDGER,
    accounts.refund_audit: finance_sql.REFUND_FINDINGS,
    payments.payment_reconciliation: finance_sql.UNRECONCILED_ORDERS,
    payments.duplicate_charges: finance_sql.DUPLICATE_CHARGES,
    payments.payment_method_performance: finance_sql.PAYMENT_METHOD_OUTCOMES,
    revenue.net_revenue_cube: sales_sql.REVENUE_CUBE,
    revenue.supplier_margin: sales_sql.SUPPLIER_MARGINS,
    revenue.rolling_state_sales: sales_sql.STATE_SALES_SERIES,
    products.top_products: sales_sql.WEEKLY_BEST_SELLERS,
    products.product_abc_classes: sales_sql.ABC_CLASSES,
    products.stock_cover: sales_sql.STOCK_COVER,
    products.return_rates: sales_sql.RETURN_RATES,
    fulfilment.order_status_transitions: sales_sql.STATUS_TRANSITIONS,
    fulfilment.open_order_backlog: sales_sql.DAILY_BACKLOG,
    baskets.products_bought_together: sales_sql.PRODUCT_PAIRS,
    baskets.frequent_baskets: sales_sql.FREQUENT_ITEMSETS,
    behaviour.customer_rfm: customers_sql.RFM_SCORES,
    behaviour.cohort_retention: customers_sql.WEEKLY_COHORTS,
    behaviour.customer_lifetime_summary: customers_sql.CUSTOMER_PROFILES,
    identity.customer_identity_clusters: customers_sql.ACCOUNT_CLUSTERS,
    identity.similar_customer_names: customers_sql.SIMILAR_NAME_PAIRS,
    identity.similar_name_groups: customers_sql.SIMILAR_NAME_GROUPS,
}

SQL_BY_JOB = {
    jobs.silver_customers: silver_sql.CLEAN_CUSTOMERS,
    jobs.silver_products: silver_sql.CLEAN_PRODUCTS,
    jobs.silver_orders: silver_sql.CLEAN_ORDERS,
    jobs.silver_payments: silver_sql.CLEAN_PAYMENTS,
    jobs.silver_returns: silver_sql.CLEAN_RETURNS,
    jobs.silver_daily_run: silver_sql.LATEST_DAY_COUNTS,
    rejects.silver_quarantine: silver_sql.REJECTED_ROWS,
    rejects.cleaning_audit: silver_sql.OUTCOME_COUNTS,
    orphans.release_orphan_orders: silver_sql.HELD_ORDERS,
    customer_tables.upsert_customer_master: incremental_sql.CUSTOMER_MASTER,
    customer_tables.customer_history: incremental_sql.CUSTOMER_VERSIONS,
    order_tables.merge_current_orders: incremental_sql.CURRENT_ORDERS,
    order_tables.refresh_daily_sales: incremental_sql.DAILY_SALES,
    erasure.erase_customer: customers_sql.LAYERS_AFTER_ERASURE,
}

SQL_BY_QUERY = SQL_BY_REPORT | SQL_BY_JOB


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])


def test_reference_sql_returns_rows_for_every_query(data_dir):
    for query, reference_sql in SQL_BY_QUERY.items():
        assert run_sql(data_dir, reference_sql)[1], query.__name__


@pytest.mark.parametrize("report", SQL_BY_REPORT)
def test_report_accepts_empty_feeds(spark, tmp_path, report):
    empty_dir = write_feeds(tmp_path, {})
    assert_matches_sql(report(spark, empty_dir), empty_dir, SQL_BY_REPORT[report])

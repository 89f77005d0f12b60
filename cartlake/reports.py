"""CLI registry of the reports that only read the raw feeds, keyed by name."""

from cartlake.plans.bronze import orders
from cartlake.plans.customers import behaviour, identity
from cartlake.plans.finance import accounts, payments
from cartlake.plans.models import abuse
from cartlake.plans.quality import integrity, monitors, prices
from cartlake.plans.sales import baskets, fulfilment, paths, products, revenue
from cartlake.plans.silver import previews
from cartlake.plans.sketches import summaries

REPORTS = {
    report.__name__: report
    for report in (
        orders.enrich_orders,
        orders.assign_random_parent,
        orders.sample_exact,
        previews.dedupe_by_key,
        previews.failed_value_checks,
        previews.text_standardization,
        monitors.partition_counts,
        monitors.partition_calendar,
        monitors.column_profile,
        monitors.vocabulary_mapping,
        monitors.payment_status_drift,
        integrity.duplicate_key_report,
        integrity.orphan_references,
        integrity.valid_references,
        integrity.code_collisions,
        integrity.code_collision_members,
        integrity.date_sequence_violations,
        prices.markup_price_check,
        prices.line_total_check,
        prices.order_price_as_of,
        prices.price_outliers,
        accounts.customer_ledger,
        accounts.refund_audit,
        payments.payment_reconciliation,
        payments.duplicate_charges,
        payments.payment_method_performance,
        revenue.net_revenue_cube,
        revenue.supplier_margin,
        revenue.rolling_state_sales,
        products.top_products,
        products.product_abc_classes,
        products.stock_cover,
        products.return_rates,
        fulfilment.order_status_transitions,
        fulfilment.open_order_backlog,
        baskets.products_bought_together,
        baskets.frequent_baskets,
        paths.product_path_rank,
        behaviour.customer_rfm,
        behaviour.cohort_retention,
        behaviour.customer_lifetime_summary,
        identity.customer_identity_clusters,
        identity.similar_customer_names,
        identity.similar_name_groups,
        summaries.approx_order_value_quantiles,
        summaries.approx_hot_keys,
        abuse.refund_abuse_scores,
    )
}

"""Binary classifiers for order returns, payment failures and repeat purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.datasets import CUSTOMERS, ORDERS, PAYMENTS, PRODUCTS, RETURNS
from cartlake.functions.dates import truncate_to_date, epoch_seconds
from cartlake.operators.joins import distinct_ids, lookup, union_all
from cartlake.operators.records import earliest_per_key
from cartlake.plans.models.training import (
    HOLDOUT_DAYS,
    ModelRun,
    fit_and_score_holdout,
    save_scores,
    train_and_score,
)
from cartlake.plans.views import (
    FeedDateRange,
    normalize_column,
    current,
    is_failed,
    is_successful,
    get_earliest_records,
    versions,
)
from cartlake.sources.lake import Lake
from cartlake.workspace import run_concurrently, materialize

# Typical values used to centre the features.
TYPICAL_AMOUNT = 3000
TYPICAL_RATING = 4
TYPICAL_DELIVERY_DAYS = 5

# Time slot length, and the number of completed slots in the lookback window for payment outcomes.
SLOT_SECONDS = 300
RECENT_SLOTS = 18

# Number of folds for out-of-fold scoring of payments that span the cutoff, to avoid label leakage.
PAYMENT_FOLDS = 2


def _log_amount(amount_col: str) -> Column:
    return F.log(F.col(amount_col).cast("double") / TYPICAL_AMOUNT)


def score_return_risk(lake: Lake) -> DataFrame:
    """Train a return classifier on delivered orders and score those from the last three weeks."""
    orders = lake.feed(ORDERS).read()
    cutoff = FeedDateRange.of(orders).days_before_end(HOLDOUT_DAYS)
    order_cols = ["product_id", "category", "total_amount", "estimated_delivery_days"]
    is_delivered = F.col("order_status") == "delivered"
    delivered = current(orders, ORDERS, "order_status", *order_cols).where(is_delivered)
    products = current(
        lake.feed(PRODUCTS).read(), PRODUCTS, "rating", "category"
    ).select("product_id", "rating", F.col("category").alias("listed_category"))
    returned = distinct_ids(lake.feed(RETURNS).read(), "order_id").withColumn(
        "hit", F.lit(True)
    )
    examples = lookup(
        delivered.join(returned, "order_id", "left"), products, "product_id", "left"
    )
    examples = examples.select(
        "order_id",
        F.col("hit").isNotNull().alias("was_returned"),
        (truncate_to_date("created_at") > cutoff).alias("held_out"),
        *order_cols,
        "rating",
        "listed_category",
    )
    rating = F.col("rating")
    delivery_days = F.col("estimated_delivery_days")
    features = {
        "category": F.coalesce("category", "listed_category"),
        "rating": F.when(rating.between(1, 5), rating - TYPICAL_RATING),
        "slowness": F.when(
            delivery_days.between(1, 30), delivery_days / TYPICAL_DELIVERY_DAYS - 1
        ),
        "log_amount": _log_amount("total_amount"),
    }
    run = ModelRun(lake, "return_risk")
    return train_and_score(examples, features, run, "return_probability")


def _count_recent_outcomes(events: DataFrame, key: str) -> DataFrame:
    """Count failures and successes over the preceding `RECENT_SLOTS` slots, per `key` and slot."""
    slot_counts = events.groupBy(key, "slot").agg(
        F.count_if(is_failed()).alias("failures"),
        F.count_if(is_successful()).alias("successes"),
    )
    # Pre-aggregation limits the window to one row per slot, even for hot keys.
    lookback_window = (
        Window.partitionBy(key).orderBy("slot").rangeBetween(-RECENT_SLOTS, -1)
    )
    rolling_sums = (
        F.sum(name).over(lookback_window).alias(f"{key}_{name}")
        for name in ("failures", "successes")
    )
    return slot_counts.select(key, "slot", *rolling_sums)


def score_payment_failures(lake: Lake) -> DataFrame:
    """Train on payment statuses as of three weeks ago and score the payments settled since.

    Features are computed as of a payment's first record, using only outcomes recorded strictly
    before it. A payment that began before the cutoff is scored out of fold, by a model trained
    without any status from its fold of payment ids.
    """
    payments = lake.feed(PAYMENTS).read()
    cutoff = FeedDateRange.of(payments).days_before_end(HOLDOUT_DAYS)
    payment_cols = [
        "order_id",
        "customer_id",
        "payment_method",
        "amount",
        "payment_status",
    ]
    events = materialize(
        versions(payments, PAYMENTS, *payment_cols)
        .withColumns({name: normalize_column(PAYMENTS, name) for name in payment_cols})
        .withColumn("slot", F.floor(epoch_seconds("created_at") / SLOT_SECONDS))
        .distinct()
    )
    is_pre_cutoff = truncate_to_date("created_at") <= cutoff
    recorded_at = F.col("created_at")
    attempts = materialize(
        earliest_per_key(
            events,
            ["payment_id"],
            at_cutoff=F.max_by("payment_status", F.when(is_pre_cutoff, recorded_at)),
            since_cutoff=F.max_by(
                "payment_status", F.when(~is_pre_cutoff, recorded_at)
            ),
        )
    )
    run = ModelRun(lake, "payment_failure")

    def score_fold(fold: int | None) -> DataFrame:
        in_fold = F.pmod(F.xxhash64("payment_id"), PAYMENT_FOLDS).eqNullSafe(fold)
        training = attempts.where(~in_fold).withColumn("held_out", F.lit(False))
        holdout = attempts.where(
            ~is_pre_cutoff if fold is None else is_pre_cutoff & in_fold
        )
        examples = training.unionByName(holdout.withColumn("held_out", F.lit(True)))
        masked_events = events.withColumn(
            "payment_status", F.when(~in_fold, F.col("payment_status"))
        )
        path = (
            run.model_path if fold is None else f"{run.model_path}_without_fold_{fold}"
        )
        return fit_and_score_holdout(
            *_build_payment_features(examples, masked_events),
            path,
            "failure_probability",
        )

    folds = [None, *range(PAYMENT_FOLDS)]
    return save_scores(union_all(run_concurrently(lake.spark, score_fold, folds)), run)


def _build_payment_features(
    attempts: DataFrame, events: DataFrame
) -> tuple[DataFrame, dict]:
    """Return labelled settled attempts and their feature expressions, using `events` as history."""
    outcome = F.when(F.col("held_out"), F.col("since_cutoff")).otherwise(
        F.col("at_cutoff")
    )
    attempts = attempts.withColumn("outcome", outcome).where(
        outcome.isin("success", "failed")
    )
    first_failures = (
        events.where(is_failed())
        .groupBy("order_id")
        .agg(F.min("created_at").alias("order_failed_at"))
    )
    attempts = lookup(attempts, first_failures, "order_id", "left")
    features = {
        "method": F.col("payment_method"),
        "hour": F.hour("created_at").cast("string"),
        "log_amount": _log_amount("amount"),
        "is_retry": (F.col("order_failed_at") < F.col("created_at")).cast("double"),
    }
    for key in ("payment_method", "customer_id"):
        outcome_counts = _count_recent_outcomes(events, key)
        attempts = lookup(attempts, outcome_counts, [key, "slot"], "left")
        features |= {name: F.log1p(name) for name in outcome_counts.columns[2:]}
    examples = attempts.select(
        "payment_id",
        (F.col("outcome") == "failed").alias("has_failed"),
        *attempts.drop("payment_id").columns,
    )
    return examples, features


def _build_buyer_features(
    active_days: DataFrame, customers: DataFrame, as_of_date: Column
) -> DataFrame:
    """Build point-in-time buyer features through `as_of_date`, with the `bought_again` label."""
    days_ago = F.datediff(as_of_date, "day")
    observed_days_ago = F.when(days_ago >= 0, days_ago)
    buyers = active_days.groupBy("customer_id").agg(
        F.bool_or(days_ago.between(-HOLDOUT_DAYS, -1)).alias("bought_again"),
        F.min(observed_days_ago).alias("idle_days"),
        F.max(observed_days_ago).alias("tenure_days"),
        F.count(observed_days_ago).alias("active_days"),
        F.count_if(observed_days_ago < HOLDOUT_DAYS).alias("recent_days"),
    )
    loyalty_levels = current(
        customers.where(truncate_to_date("created_at") <= as_of_date),
        CUSTOMERS,
        "loyalty_level",
    )
    return buyers.where("active_days > 0").join(
        loyalty_levels.drop("created_at"), "customer_id", "left"
    )


def score_repeat_purchases(lake: Lake) -> DataFrame:
    """Predict repeat purchases in the last three weeks, training on the three weeks before."""
    orders = lake.feed(ORDERS).read()
    customers = lake.feed(CUSTOMERS).read()
    date_range = FeedDateRange.of(orders)
    purchases = get_earliest_records(orders, ORDERS, "customer_id").dropna()
    active_days = purchases.select(
        "customer_id", truncate_to_date("created_at").alias("day")
    ).distinct()
    training, holdout = (
        _build_buyer_features(
            active_days, customers, date_range.days_before_end(periods * HOLDOUT_DAYS)
        )
        for periods in (2, 1)
    )
    examples = training.withColumn("held_out", F.lit(False)).unionByName(
        holdout.withColumn("held_out", F.lit(True))
    )
    tenure_periods = F.col("tenure_days") / HOLDOUT_DAYS
    features = {
        "level": F.col("loyalty_level"),
        "idle": F.col("idle_days") / HOLDOUT_DAYS,
        "log_tenure": F.log(tenure_periods + 0.5),
        "log_active_days": F.log("active_days"),
        "log_recent_days": F.log1p("recent_days"),
    }
    run = ModelRun(lake, "repeat_purchase")
    return train_and_score(examples, features, run, "repeat_probability")


def return_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recently delivered order's return probability, with the actual label."""
    return score_return_risk(Lake.scratch(spark, data_dir))


def payment_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent payment's failure probability, with the actual label."""
    return score_payment_failures(Lake.scratch(spark, data_dir))


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each buyer's probability of reordering within three weeks, with the actual label."""
    return score_repeat_purchases(Lake.scratch(spark, data_dir))

"""Feed-level quality monitors: daily volumes, column profiles, label mappings and status drift."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.datasets import (
    DATASETS,
    DOUBLE,
    PAYMENTS,
    TEXT,
    Dataset,
    get_column_types,
)
from cartlake.functions.dates import truncate_to_date, explode_date_range
from cartlake.functions.text import normalize_label, is_not_blank, normalize_whitespace
from cartlake.operators.joins import union_all
from cartlake.plans.silver.rules import CLEANING_RULES, deduplicate_per_day
from cartlake.sources.lake import open_feed, read_feed, read_feed_map, read_vocabulary
from cartlake.vocabulary import PAYMENT_STATUS_WEIGHTS, Vocabulary

SPIKE_FACTOR = 2
SPIKE_BASELINE_DAYS = 7
DRIFT_THRESHOLD = Fraction(5, 100)


def check_daily_volumes(feeds: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Return the row count, late-arriving row count and verdict per dataset and calendar day.

    A day is `missing` if it has no rows, and a `spike` if it exceeds twice the prior week's mean.
    """
    delay = F.datediff("partition_date", truncate_to_date("created_at")).alias("delay")
    key_cols = ["dataset", "partition_date"]
    volumes_df = (
        union_all(
            raw.select(F.lit(dataset.name).alias("dataset"), "partition_date", delay)
            for dataset, raw in feeds.items()
        )
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("delay") > 0).alias("late_rows"),
            F.max("delay").alias("max_delay_days"),
        )
    )
    date_spine_df = (
        volumes_df.agg(
            F.min("partition_date").alias("first"),
            F.max("partition_date").alias("last"),
        )
        .select(explode_date_range("first", "last").alias("partition_date"))
        .withColumn("dataset", F.explode(F.lit([dataset.name for dataset in feeds])))
    )
    baseline_window = (
        Window.partitionBy("dataset")
        .orderBy("partition_date")
        .rowsBetween(-SPIKE_BASELINE_DAYS, -1)
    )
    row_count = F.col("row_count")
    has_baseline = F.count("*").over(baseline_window) == SPIKE_BASELINE_DAYS
    exceeds_baseline = row_count * SPIKE_BASELINE_DAYS > SPIKE_FACTOR * F.sum(
        row_count
    ).over(baseline_window)
    verdict = F.when(row_count == 0, "missing").when(
        has_baseline & exceeds_baseline, "spike"
    )
    return (
        date_spine_df.join(volumes_df, key_cols, "left")
        .fillna(0, ["row_count", "late_rows"])
        .withColumn("verdict", verdict.otherwise("ok"))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null, blank, non-finite and exact distinct counts and max text length."""
    column_types = get_column_types(df.schema)
    text_cols = [name for name, dtype in column_types.items() if dtype == TEXT]
    double_cols = [name for name, dtype in column_types.items() if dtype == DOUBLE]
    # Adding zero normalizes -0.0 to 0.0. For all other values, casting to string preserves
    # both equality and inequality.
    strings_df = df.withColumns(
        {name: F.col(name) + 0.0 for name in double_cols}
    ).select(*(F.col(name).cast("string") for name in column_types))
    grouped_values = strings_df.unpivot([], None, "column_name", "value").groupBy(
        "column_name", "value"
    )
    # A zero-count null placeholder gives every column an output row, even for an empty table.
    placeholders_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(column_types))).alias("column_name"),
        F.lit(0).alias("count"),
    )
    value = F.col("value")
    count = F.col("count")
    column_name = F.col("column_name")
    conditions = {
        "null_count": value.isNull(),
        "blank_count": value.isNotNull() & ~is_not_blank(value),
        "non_finite_count": column_name.isin(double_cols)
        & value.isin("NaN", "Infinity", "-Infinity"),
    }
    return (
        union_all([grouped_values.count(), placeholders_df])
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            *(
                F.sum(F.when(cond, count).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            ),
            F.count(value).alias("distinct_count"),
            F.max(F.when(column_name.isin(text_cols), F.length(value))).alias(
                "max_length"
            ),
        )
    )


def map_spellings(raw: DataFrame, field: str, vocabulary: Vocabulary) -> DataFrame:
    """Map each raw value of `field` to its standard value, with row count and first-seen date."""
    raw_values_df = (
        raw.where(F.col(field).isNotNull())
        .groupBy(F.col(field).alias("raw_value"))
        .agg(
            F.count("*").alias("row_count"), F.min("partition_date").alias("first_date")
        )
    )
    return vocabulary.with_term(raw_values_df, field, "raw_value", "term").select(
        F.lit(field).alias("field_name"),
        "raw_value",
        F.coalesce("term", normalize_whitespace("raw_value")).alias("standard_value"),
        F.isnotnull("term").alias("is_known"),
        "row_count",
        "first_date",
    )


def measure_status_drift(payments: DataFrame) -> DataFrame:
    """Return daily payment status counts and their total variation distance from the baseline."""
    weights = {
        status.lower(): weight for status, weight in PAYMENT_STATUS_WEIGHTS.items()
    }
    columns = ["payment_id", "partition_date", "created_at", "payment_status"]
    status = F.col("status")
    counts_df = (
        deduplicate_per_day(payments.select(*columns), PAYMENTS)
        .withColumn("status", normalize_label("payment_status"))
        .groupBy("partition_date")
        .agg(*(F.count_if(status == name).alias(f"{name}_count") for name in weights))
    )
    # Compare using integer arithmetic, so a day exactly at the threshold isn't flagged.
    total_weight = sum(weights.values())
    total = sum(F.col(f"{name}_count") for name in weights)
    abs_diff = sum(
        F.abs(F.col(f"{name}_count") * total_weight - total * w)
        for name, w in weights.items()
    )
    scale = total * (2 * total_weight)
    is_drifted = (
        abs_diff * DRIFT_THRESHOLD.denominator > scale * DRIFT_THRESHOLD.numerator
    )
    return counts_df.where(total > 0).withColumns(
        {"distance": abs_diff / scale, "drifted": is_drifted}
    )


def partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per feed and daily partition. In a lake, this reads only file footers."""
    return union_all(
        open_feed(spark, data_dir, dataset)
        .row_counts()
        .select(F.lit(dataset.name).alias("dataset"), "*")
        for dataset in DATASETS
    )


def partition_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing partitions, volume spikes and late-arriving rows for every feed."""
    return check_daily_volumes(read_feed_map(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of every feed."""
    return union_all(
        profile_columns(raw).select(F.lit(dataset.name).alias("dataset"), "*")
        for dataset, raw in read_feed_map(spark, data_dir).items()
    )


def vocabulary_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each raw label is standardized and which are missing from the vocabulary."""
    vocabulary = read_vocabulary(spark, data_dir)
    return union_all(
        map_spellings(read_feed(spark, data_dir, dataset), field, vocabulary)
        for dataset in DATASETS
        for field in CLEANING_RULES[dataset].labels
    )


def payment_status_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily payment status distribution, flagging drift from the expected one."""
    return measure_status_drift(read_feed(spark, data_dir, PAYMENTS))

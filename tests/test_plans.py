"""Test the physical plan properties required to handle large and skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from cartlake.datasets import CUSTOMERS, ORDERS, PRODUCTS
from cartlake.operators import joins, sampling
from cartlake.operators.ordered import sort_within_groups
from cartlake.operators.sampling import exact_sample
from cartlake.operators.similarity import find_pairs_within_one_edit
from cartlake.plans.bronze.generators import (
    Run,
    new_customers,
    generate_orders,
    new_products,
)
from cartlake.plans.customers.identity import group_similar_names
from cartlake.plans.sales.baskets import build_baskets
from cartlake.plans.sales.products import weekly_best_sellers
from cartlake.plans.silver.rejects import parents_from_bronze
from cartlake.plans.silver.rules import clean_dataset
from cartlake.reports import REPORTS
from cartlake.sources.lake import Lake, read_feed
from cartlake.workspace import materialize
from tests.support import assert_same_rows, day, get_final_plan, settings

# Thresholds scaled down to the size of the test data.
AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_partition_sizes(df):
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


@pytest.fixture
def skewed(spark):
    return spark.range(30_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_triggers_skew_join_when_plain_join_does_not(spark, skewed, how):
    parents = skewed.groupBy("key").agg(F.max("id").alias("last"))
    with settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        assert "skew=true" not in get_final_plan(skewed.join(parents, "key", how))
        joined = joins.lookup(skewed, parents, "key", how)
        assert "skew=true" in get_final_plan(
            joined.groupBy("key").agg(*map(F.sum, joined.columns))
        )


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salting_distributes_duplicate_rows_without_changing_result(
    spark, how, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 500)
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    facts = spark.range(30_000, numPartitions=16).selectExpr(key_expr)
    parents = spark.range(20_000).selectExpr("id AS key", "-id AS value")
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        joined = joins.salted_lookup(facts, parents, "key", how, raw=facts)
        assert_same_rows(joined, facts.join(parents, "key", how))
        assert max(get_partition_sizes(joined)) < 3000


@pytest.mark.usefixtures("many_tasks")
def test_cleaning_orders_uses_skew_join_for_guest_account(spark, shop_dir):
    lake = Lake.scratch(spark, shop_dir)
    cleaned = clean_dataset(
        lake.feed(ORDERS).read(), ORDERS, parents=parents_from_bronze(lake)
    )
    with settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        assert re.search(r"Join\(skew=true\) \[customer_id", get_final_plan(cleaned))


@pytest.mark.usefixtures("many_tasks")
def test_sort_within_groups_splits_hot_key_into_balanced_partitions(spark, skewed):
    with settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        part_files = sort_within_groups(skewed, ["key"], ["id"]).rows().inputFiles()
    assert (
        max(spark.read.parquet(path).count() for path in part_files) < 2 * 30_000 / 32
    )


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("report", REPORTS.values())
def test_reports_have_no_cross_join_python_udf_or_global_window(
    spark, odd_dir, report, monkeypatch
):
    plans = []
    df_class = type(spark.range(0))
    original_write = df_class.write

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write.fget(df)

    monkeypatch.setattr(df_class, "write", property(capture_plan))
    capture_plan(report(spark, odd_dir))
    for plan in plans:
        assert not re.search("Cartesian|NestedLoop|Python", plan)
        assert not re.search(
            r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan
        )


def test_pairs_for_common_name_are_distributed_across_partitions(spark):
    same_name_df = spark.range(2000).selectExpr(
        "id", "'guest' AS name", "'pune' AS city"
    )
    pairs = find_pairs_within_one_edit(same_name_df, "id", "name", ["city"])
    sizes = get_partition_sizes(pairs)
    assert sum(sizes) == 2000 * 1999 // 2 and max(sizes) < sum(sizes) / 2


def test_common_name_forms_one_group_with_one_row_per_account(spark):
    name_expr = "CASE WHEN id % 3 = 0 THEN 'guest' WHEN id = 1 THEN 'guests' ELSE md5(string(id)) END"
    column_exprs = {
        "customer_id": "string(id)",
        "customer_name": name_expr,
        "city": "'a'",
        "state": "'b'",
    }
    accounts = spark.range(6000).withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )
    groups = group_similar_names(accounts.withColumn("created_at", F.lit(0)))
    sizes = groups.groupBy("spelling_id", "group_id", "group_size").count()
    assert_same_rows(sizes, [("0", "0", 2001, 2000), ("1", "0", 2001, 1)])


def test_top_k_and_basket_limits_apply_before_shuffle(spark, odd_dir):
    orders = read_feed(spark, odd_dir, ORDERS)
    for limited in (
        weekly_best_sellers(orders),
        build_baskets(orders, "product_id", 30),
    ):
        assert re.search("WindowGroupLimit .*Partial", get_final_plan(limited))


def test_reports_prune_unused_columns(spark, odd_dir):
    plan = get_final_plan(weekly_best_sellers(read_feed(spark, odd_dir, ORDERS)))
    scanned_columns = set(
        re.findall(r"(\w+)#", re.search(r"FileScan parquet \[(.*?)\]", plan)[1])
    )
    report_columns = {
        "product_id",
        "category",
        "total_amount",
        "order_status",
        "order_date",
    }
    assert scanned_columns == {"order_id", "created_at", *report_columns}


@pytest.mark.parametrize("generate", [new_customers, new_products])
def test_dimensions_are_generated_without_shuffle(spark, generate):
    assert "Exchange" not in get_final_plan(generate(spark, 10, Run(day(0))))


def test_generate_orders_broadcasts_small_parent_tables(spark, odd_dir):
    parents = [read_feed(spark, odd_dir, dataset) for dataset in (CUSTOMERS, PRODUCTS)]
    plan = get_final_plan(
        generate_orders(*parents, 3_000_000, Run(day(0))).where("order_id < '00001'")
    )
    assert "BroadcastHashJoin" in plan and "ShuffleQueryStage" not in plan


def test_sampling_shuffles_full_rows_only_for_candidates(spark, shop_dir, monkeypatch):
    def capture_plan(df):
        plans.append(get_final_plan(df))
        return materialize(df)

    plans = []
    monkeypatch.setattr(sampling, "materialize", capture_plan)
    exact_sample(read_feed(spark, shop_dir, ORDERS), 0.05, seed=1)
    count_plan, _, candidate_plan = plans
    assert re.search(
        r"Exchange hashpartitioning\(_digest#\d+, \d+\).*\n.*partial_count", count_plan
    )
    scan_stages = re.findall(
        r"(?s)Exchange (?:(?!Exchange ).)*?bronze_orders", candidate_plan
    )
    assert len(scan_stages) == 2
    for stage in scan_stages:
        assert re.search(r"Filter .*pmod|BroadcastHashJoin .*LeftSemi", stage)

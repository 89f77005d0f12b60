"""Top-N recommendations of products that each customer has not yet purchased.

A product's score for a customer is its popularity (its share of distinct customer-product pairs)
plus the highest confidence of any association rule from a product they have purchased. For a
customer with n purchased products, the exact top ten over the whole catalogue are therefore among
the n + 10 best sellers and the top n + 10 related products of each purchased product. Lower-ranked
candidates never need to be joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.datasets import ORDERS
from cartlake.functions.dates import truncate_to_date
from cartlake.operators.copies import replicate_rows
from cartlake.operators.joins import lookup, union_all
from cartlake.operators.ordered import (
    sort_within_groups,
    add_row_number,
    group_row_number,
)
from cartlake.plans.models.training import ModelRun
from cartlake.plans.sales.paths import extract_purchases, with_previous_product
from cartlake.plans.views import FeedDateRange
from cartlake.sources.lake import Lake
from cartlake.workspace import materialize

HOLDOUT_DAYS = 14
NUM_RECOMMENDATIONS = 10

# Pseudocount added to each product's total, which lowers the confidence of low-support products.
SMOOTHING = 10

# Number of best sellers to broadcast. Customers who need more candidates are salted to avoid skew.
COMMON_REACH = 1000

# Related products are joined in pages of this many ranks, so rows fan out only after the shuffle.
PLACES_PER_PAGE = 32

_PURCHASE_KEYS = ["customer_id", "product_id"]


def find_related_products(purchases: DataFrame) -> DataFrame:
    """Pair each product with every `companion` bought right before or after, with `confidence`."""
    transitions = purchases.where(F.col("previous_product") != F.col("product_id"))
    pair_cols = ["previous_product", "product_id"]
    pair_counts = materialize(
        transitions.groupBy(
            F.least(*pair_cols).alias("product_id"),
            F.greatest(*pair_cols).alias("companion"),
        ).agg(F.count_distinct("customer_id").alias("buyers"))
    )
    pairs = pair_counts.unionByName(
        pair_counts.toDF("companion", "product_id", "buyers")
    )
    totals = pairs.groupBy("product_id").agg(F.sum("buyers").alias("total"))
    # Any pair can occur once by chance, so discount the first buyer.
    confidence = ((F.col("buyers") - 1) / (F.col("total") + SMOOTHING)).alias(
        "confidence"
    )
    rules = lookup(pairs.where("buyers > 1"), totals, "product_id")
    return rules.select("product_id", "companion", confidence)


def score_candidates(history: DataFrame, count: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Compute `popularity` and `score` for every candidate for a customer's top `count`."""
    purchases = with_previous_product(history)
    purchased_products = materialize(purchases.select(*_PURCHASE_KEYS).distinct())
    popularity = (F.count("*") / purchased_products.count()).alias("popularity")
    products = purchased_products.groupBy("product_id").agg(popularity)
    products = materialize(
        add_row_number(products, [F.desc("popularity"), "product_id"], "place")
    )
    rank_limits = materialize(
        purchased_products.groupBy("customer_id").agg(
            (F.count("*") + count).alias("reach")
        )
    )
    best_sellers = _best_seller_candidates(rank_limits, products).selectExpr(
        "*", "popularity AS score"
    )

    related_popularity = products.select(
        F.col("product_id").alias("companion"), "popularity"
    )
    rules = lookup(find_related_products(purchases), related_popularity, "companion")
    rules = rules.withColumn("score", F.col("popularity") + F.col("confidence"))
    ranked_rules = sort_within_groups(
        rules, ["product_id"], [F.desc("score"), "companion"]
    )
    ranked_rules = materialize(ranked_rules.measure(place=group_row_number()).rows())
    rule_counts = ranked_rules.groupBy("product_id").agg(F.max("place").alias("length"))
    seed_products = lookup(
        lookup(purchased_products, rule_counts, "product_id"),
        rank_limits,
        "customer_id",
    )
    seed_products = seed_products.select(
        *_PURCHASE_KEYS, F.least("length", "reach").alias("reach")
    )
    page_counts = seed_products.withColumn(
        "pages", F.ceil(F.col("reach") / PLACES_PER_PAGE)
    )
    paged_rules = ranked_rules.withColumn(
        "page", F.floor((F.col("place") - 1) / PLACES_PER_PAGE)
    )
    related = lookup(
        replicate_rows(page_counts, "pages", "page"),
        paged_rules,
        ["product_id", "page"],
    )
    related = related.where("place <= reach")
    candidate_dfs = [best_sellers, related.withColumn("product_id", F.col("companion"))]
    # Purchased products are unioned in with a null score, which flags them for exclusion below.
    rows = union_all([*candidate_dfs, purchased_products]).select(
        *_PURCHASE_KEYS, "popularity", "score"
    )
    return (
        _repartition_by_customer(rows, rank_limits)
        .groupBy(*_PURCHASE_KEYS, "spread")
        .agg(
            F.max("popularity").alias("popularity"),
            F.max("score").alias("score"),
            F.bool_or(F.isnull("score")).alias("is_owned"),
        )
        .where("NOT is_owned")
        .drop("spread", "is_owned")
    )


def _best_seller_candidates(rank_limits: DataFrame, products: DataFrame) -> DataFrame:
    """Join each customer to the best sellers ranked within their limit (`reach`)."""
    is_head = F.col("place") <= COMMON_REACH
    head_ranks = _places(
        rank_limits.withColumn("reach", F.least("reach", F.lit(COMMON_REACH)))
    )
    tail_ranks = _places(rank_limits.where(F.col("reach") > COMMON_REACH)).where(
        ~is_head
    )
    head_candidates = head_ranks.join(F.broadcast(products.where(is_head)), "place")
    return head_candidates.unionByName(lookup(tail_ranks, products, "place"))


def _repartition_by_customer(rows: DataFrame, rank_limits: DataFrame) -> DataFrame:
    """Co-locate each customer's rows for better compression, salting skewed keys with `spread`."""
    customer_hash = F.xxhash64("customer_id")
    skewed_keys = (
        rank_limits.where(F.col("reach") > COMMON_REACH)
        .select(customer_hash.alias("large"))
        .distinct()
    )
    salt = F.when(F.col("large").isNotNull(), F.hash("product_id")).alias("spread")
    flagged = rows.join(
        F.broadcast(skewed_keys), customer_hash == F.col("large"), "left"
    )
    return flagged.select(*rows.columns, salt).repartition("customer_id", "spread")


def _places(rows: DataFrame) -> DataFrame:
    """Explode each row into one row per rank (`place`) from 1 through its `reach`."""
    return replicate_rows(rows, "reach", "place").withColumn(
        "place", F.col("place") + 1
    )


def top_n_per_customer(
    candidates: DataFrame, score_col: str, count: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each customer's top `count` candidates. Spark also prunes them before the shuffle."""
    window = Window.partitionBy("customer_id").orderBy(F.desc(score_col), "product_id")
    ranked = candidates.select(
        "customer_id",
        F.row_number().over(window).alias("product_rank"),
        "product_id",
        score_col,
    )
    return ranked.where(F.col("product_rank") <= count)


def recommend(lake: Lake) -> DataFrame:
    """Save recommendations trained with the last two weeks held out, and report holdout hits."""
    orders = lake.feed(ORDERS).read()
    purchases = materialize(extract_purchases(orders))
    is_training = truncate_to_date("created_at") <= FeedDateRange.of(
        orders
    ).days_before_end(HOLDOUT_DAYS)
    candidates = materialize(score_candidates(purchases.where(is_training)))
    run = ModelRun(lake, "recommendations")
    recommendations = run.save(
        "recommendations", top_n_per_customer(candidates, "score")
    )

    top_n_by_metric = {
        "hits": recommendations,
        "best_seller_hits": top_n_per_customer(candidates, "popularity"),
    }
    recommended_ids = F.collect_list("product_id").alias("offered")
    recommendation_lists = union_all(
        top_n.groupBy("customer_id")
        .agg(recommended_ids)
        .withColumn("offer", F.lit(name))
        for name, top_n in top_n_by_metric.items()
    )
    matches = lookup(
        purchases.where(~is_training).select(*_PURCHASE_KEYS),
        recommendation_lists,
        "customer_id",
    )
    matches = matches.where(F.array_contains("offered", F.col("product_id")))
    hits = matches.select("offer", "customer_id").distinct()
    run.report_quality(
        hits.agg(
            *(
                F.count_if(F.col("offer") == name).alias(name)
                for name in top_n_by_metric
            )
        )
    )
    return recommendations


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's top ten products that they haven't purchased, ranked by score."""
    return recommend(Lake.scratch(spark, data_dir))

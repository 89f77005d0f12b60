"""Daily demand forecast per category over a two-week horizon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.datasets import ORDERS
from cartlake.functions.dates import truncate_to_date, explode_date_range
from cartlake.functions.money import sum_units
from cartlake.plans.models.training import ModelRun
from cartlake.plans.views import FeedDateRange, get_earliest_records
from cartlake.sources.lake import Lake
from cartlake.vocabulary import Vocabulary

HORIZON_DAYS = 14

# A four-week period captures both weekly seasonality and the promotion on every fourth Sunday.
CYCLE_DAYS = 28


def aggregate_daily_units(orders: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Sum `units` ordered per category and day. `step` is the day offset from the horizon start."""
    date_range = FeedDateRange.of(orders)
    horizon_start = date_range.days_before_end(HORIZON_DAYS - 1)
    placed_orders = get_earliest_records(orders, ORDERS, "category", "quantity")
    daily_units = (
        vocabulary.with_term(placed_orders, "category", "category", "term")
        .groupBy(
            F.col("term").alias("category"), truncate_to_date("created_at").alias("day")
        )
        .agg(sum_units("quantity").alias("units"))
    )
    days = explode_date_range(F.least(date_range.first, horizon_start), date_range.last)
    categories = vocabulary.terms_of(orders.sparkSession, "category")
    date_spine = categories.toDF("category").withColumn("day", days)
    series = date_spine.join(daily_units, ["category", "day"], "left").fillna(
        0, "units"
    )
    return series.withColumn("step", F.datediff("day", horizon_start))


def extrapolate(series: DataFrame) -> DataFrame:
    """Compute `forecast_units` and a constant `baseline_units` for the horizon from earlier days.

    Demand is modelled as an exponential trend with multiplicative seasonality. The growth rate is
    fitted across days at the same position in the cycle. A position with no history falls back to
    the weekday average, then to the category average.
    """
    # Each window partition holds at most one row per calendar day.
    step = F.col("step")
    category_window = Window.partitionBy("category")
    cycle_window = Window.partitionBy("category", F.pmod(step, CYCLE_DAYS))
    weekday_window = Window.partitionBy("category", F.pmod(step, 7))
    train_units = F.when(step < 0, F.col("units"))
    train_step = F.when(step < 0, step)

    offset = F.col("offset")
    growth_rate = F.try_divide(
        F.sum(offset * F.log1p(train_units)).over(category_window),
        F.sum(offset * offset).over(category_window),
    )
    detrended_mean = F.avg(train_units / F.col("trend"))
    levels = [
        detrended_mean.over(window)
        for window in (cycle_window, weekday_window, category_window)
    ]
    last_cycle_units = F.sum(
        F.when(step.between(-CYCLE_DAYS, -1), train_units).otherwise(0)
    ).over(category_window)
    return (
        series.withColumn("offset", train_step - F.avg(train_step).over(cycle_window))
        .withColumn("trend", F.exp(F.coalesce(growth_rate, F.lit(0.0)) * step))
        .withColumn("forecast_units", F.coalesce(*levels, F.lit(0.0)) * F.col("trend"))
        .withColumn("baseline_units", last_cycle_units / CYCLE_DAYS)
        .where(step >= 0)
        .select(
            "category",
            F.col("day").alias("forecast_date"),
            F.col("units").alias("actual_units"),
            "forecast_units",
            "baseline_units",
        )
    )


def forecast_demand(lake: Lake) -> DataFrame:
    """Save a backtest of the last two weeks and report forecast and baseline absolute errors."""
    run = ModelRun(lake, "demand")
    series = aggregate_daily_units(lake.feed(ORDERS).read(), lake.vocabulary)
    forecast = run.save("forecast", extrapolate(series))
    error_aggs = [
        F.sum(F.abs(F.col(f"{name}_units") - F.col("actual_units"))).alias(
            f"{name}_error"
        )
        for name in ("forecast", "baseline")
    ]
    run.report_quality(forecast.agg(*error_aggs))
    return forecast.drop("baseline_units")


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual units per category for each of the last fourteen days."""
    return forecast_demand(Lake.scratch(spark, data_dir))

import math
import random
import uuid
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from cartlake.functions import dates, money, text
from cartlake.functions.contacts import generate_contact_columns
from cartlake.functions.draws import RandomColumnGenerator
from cartlake.vocabulary import DEFAULT_VOCABULARY, StoredVocabulary, Vocabulary
from tests.support import (
    assert_matches_distribution,
    make_df,
    collect_dicts,
    collect_sorted_tuples,
)


def assert_expression_maps(spark, data_type, expression, cases, column="x"):
    """Assert that a single-column expression maps each key of `cases` to its value."""
    df = make_df(spark, f"{column} {data_type}", zip(cases))
    actual = collect_dicts(df.select(expression.alias("y")))
    assert [row["y"] for row in actual] == list(cases.values())


def sample_column_values(spark, column, num_rows=20_000):
    return [value for (value,) in spark.range(num_rows).select(column).collect()]


def test_normalize_whitespace_handles_only_ascii_whitespace_and_nbsp(spark):
    cases = {
        " a\t\n\r\f\x0b\xa0b ": "a b",
        "\xa0": "",
        "a\u2003b": "a\u2003b",
        None: None,
    }
    assert_expression_maps(spark, "string", text.normalize_whitespace("x"), cases)


def test_blanks_are_treated_as_null_and_ids_are_not_trimmed(spark):
    assert_expression_maps(
        spark,
        "string",
        text.is_not_blank("x"),
        {None: False, "": False, " \n": False, " a": True},
    )
    assert_expression_maps(
        spark, "string", text.blank_to_null("x"), {"\t": None, " A ": " A "}
    )
    assert_expression_maps(
        spark, "string", text.normalize_label("x"), {"\t": None, " É  b ": "é b"}
    )


def test_title_case_splits_words_only_on_spaces(spark):
    cases = {"\tnew  DELHI\t": "New Delhi", "d'ORVEK": "D'orvek", "éA-b": "Éa-b"}
    assert_expression_maps(
        spark, "string", text.title_case("x"), cases | {"": "", None: None}
    )


def test_email_format(spark):
    # These addresses are synthetic.
    valid = ["a.b+c@example.co.in", " a@example.com\n", "a." * 20_000 + "a@example.com"]
    invalid = [
        "a@b",
        "a..b@example.com",
        "a b@example.com",
        "a@example.com.",
        "a@example.c",
        None,
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_expression_maps(spark, "string", text.is_valid_email("x"), cases)


def test_contact_normalization_strips_formatting_and_nulls_placeholders(spark):
    # These phone numbers and addresses are synthetic.
    phone_cases = {
        "+91 (000) 012-3456": "0000123456",
        "910000000000": None,
        "123456789": None,
    }
    assert_expression_maps(spark, "string", text.normalize_phone("x"), phone_cases)
    assert_expression_maps(
        spark,
        "string",
        text.normalize_email("x"),
        {" A@Example.com": "a@example.com", "n/a": None},
    )


def test_vocabulary_standardizes_known_labels_and_preserves_unknown_labels(spark):
    cases = {"upi": "UPI", " CREDIT\tcard": "Credit Card", "cash  Box": "cash Box"}
    cases |= {" ": "", None: None}
    df = make_df(
        spark, "raw string, payment_method string", [(raw, raw) for raw in cases]
    )
    assert (
        dict(
            collect_sorted_tuples(DEFAULT_VOCABULARY.standardize(df, "payment_method"))
        )
        == cases
    )
    assert (
        dict(
            collect_sorted_tuples(Vocabulary({}, {}).standardize(df, "payment_method"))
        )["upi"]
        == "upi"
    )


def test_standardize_supports_large_vocabulary(spark):
    terms_df = spark.range(200_000).selectExpr(
        "'brand' AS field_name", "concat('Brand ', id) AS term"
    )
    df = make_df(spark, "brand string", [(" BRAND  199999",), ("brand 200000",)])
    standardized_df = StoredVocabulary(terms_df).standardize(df, "brand")
    assert collect_sorted_tuples(standardized_df) == [
        ("Brand 199999",),
        ("brand 200000",),
    ]


def test_cast_money_returns_null_for_unrepresentable_values(spark):
    cases = {2.675: Decimal("2.68"), -0.005: Decimal("-0.01"), 0.004: Decimal("0.00")}
    cases |= dict.fromkeys([math.nan, math.inf, 1e12, 999999999999.995, None])
    assert_expression_maps(spark, "double", money.cast_money("amount"), cases, "amount")


def test_cast_money_rounds_shortest_decimal_representation_half_up(spark):
    rng = random.Random(1)
    values = [
        (rng.randrange(10 ** rng.randint(1, 13)) + 0.5) / 100 for _ in range(20_000)
    ]
    cases = {
        value: Decimal(repr(value)).quantize(money.CENT, ROUND_HALF_UP)
        for value in values
    }
    assert_expression_maps(spark, "double", money.cast_money("amount"), cases, "amount")


def test_markup_and_line_total_are_exact_and_return_null_on_overflow(spark):
    price = F.lit(Decimal("100.10")).cast("decimal(12,2)")
    markup_cases = {
        15: Decimal("115.12"),
        -215: Decimal("-115.12"),
        2**63 - 1: None,
        None: None,
    }
    assert_expression_maps(
        spark, "bigint", money.markup_price(price, "x"), markup_cases
    )
    total_cases = {3: Decimal("300.30"), -1: Decimal("-100.10"), 2**63 - 1: None}
    assert_expression_maps(spark, "bigint", money.line_total("x", price), total_cases)


def test_timestamp_functions_ignore_daylight_saving(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 1, 999_999)
    assert_expression_maps(
        spark,
        "timestamp_ntz",
        dates.hour_start("x"),
        {dst_gap_time: datetime(2024, 3, 10, 2)},
    )
    assert_expression_maps(
        spark, "timestamp_ntz", dates.epoch_seconds("x"), {dst_gap_time: 1_710_037_801}
    )
    assert_expression_maps(
        spark, "timestamp_ntz", dates.week_start("x"), {dst_gap_time: date(2024, 3, 4)}
    )
    nanos_cases = {
        1_710_037_801_999_999_999: dst_gap_time,
        -1: datetime(1969, 12, 31, 23, 59, 59, 999_999),
    }
    assert_expression_maps(spark, "bigint", dates.from_epoch_nanos("x"), nanos_cases)


def test_random_values_depend_on_seed_and_tag_but_not_on_partitioning(spark):
    def sample_bits(seed, tag, num_partitions):
        df = spark.range(500, numPartitions=num_partitions)
        return collect_sorted_tuples(
            df.select("id", RandomColumnGenerator(seed, "id").bits(tag))
        )

    assert sample_bits(1, "a", 1) == sample_bits(1, "a", 7)
    assert not set(sample_bits(1, "a", 1)) & {
        *sample_bits(2, "a", 1),
        *sample_bits(1, "b", 1),
    }


def test_random_values_depend_on_null_position_in_composite_key(spark):
    df = make_df(spark, "a string, b string", [(None, "x"), ("x", None)])
    assert (
        df.select(RandomColumnGenerator(1, "a", "b").bits("tag")).distinct().count()
        == 2
    )


def test_random_values_are_uniformly_distributed(spark):
    generator = RandomColumnGenerator(7, "id")
    assert_matches_distribution(
        sample_column_values(spark, generator.integer("n", 1, 5)), range(1, 6)
    )
    assert_matches_distribution(
        sample_column_values(spark, generator.choice("c", "xyz")), "xyz"
    )
    assert_matches_distribution(
        sample_column_values(spark, generator.code("k", "T", 2)),
        [f"T{n:02}" for n in range(100)],
    )
    tenths = [Decimal(n) / 10 for n in range(30, 51)]
    assert_matches_distribution(
        sample_column_values(spark, generator.decimal("r", 3, 5, places=1)), tenths
    )
    days = [date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1)]
    assert_matches_distribution(
        sample_column_values(spark, generator.day("d", days[0], days[-1])), days
    )
    assert set(sample_column_values(spark, generator.day("d", days[0], days[0]))) == {
        days[0]
    }


def test_weighted_conditional_and_independent_samples_match_expected_distributions(
    spark,
):
    generator = RandomColumnGenerator(7, "id")
    weights = {"a": 85, "b": 7, "c": 8}
    assert_matches_distribution(
        sample_column_values(spark, generator.weighted_choice("w", weights)), weights
    )
    child_col = generator.dependent_choice(
        "child", generator.choice("parent", "pqr"), {"p": "ab", "q": "c"}
    )
    assert_matches_distribution(
        sample_column_values(spark, child_col), {"a": 1, "b": 1, "c": 2, None: 2}
    )
    assert_matches_distribution(
        sample_column_values(
            spark, generator.index("x", 4) * 4 + generator.index("y", 4)
        ),
        range(16),
    )


def test_generated_uuids_are_unique_and_valid_v4(spark):
    uuids = sample_column_values(spark, RandomColumnGenerator(7, "id").uuid("key"))
    assert len(set(uuids)) == len(uuids)
    assert all(str(uuid.UUID(value, version=4)) == value for value in uuids)


def test_synthetic_contacts_are_well_formed(spark):
    contacts_df = spark.range(2000).withColumns(
        generate_contact_columns(RandomColumnGenerator(7, "id"))
    )
    title_case_checks = [
        text.title_case(name) == F.col(name)
        for name in ("customer_name", "city", "state")
    ]
    has_reserved_domain = F.col("email").rlike(r"@example\.(com|net|org)$")
    for condition in (
        *title_case_checks,
        text.is_valid_email("email"),
        has_reserved_domain,
        text.normalize_phone("phone").isNotNull(),
    ):
        assert contacts_df.where(condition).count() == 2000

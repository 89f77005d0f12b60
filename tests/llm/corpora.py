"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "row rank id digest size shard slot path key count copies overlap prediction a.b".split()

SYLLABLES = {"aa": "ka mo ri ta nu", "bb": "sch ung ein ber ta", "cc": "да по ни ст ое"}


def generate_language_text(lang: str, num_words: int, seed: int = 0) -> str:
    """Generate `num_words` words in a synthetic language."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


def words(num_words: int, seed: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def generate_text(num_words: int, seed: int) -> str:
    return " ".join(words(num_words, seed))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with IDs starting at 0, spread over several partitions."""
    return make_df(spark, DOCUMENTS_SCHEMA, enumerate(texts)).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, plus a map column, which can't be hashed or compared."""
    extra_cols = [F.lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return df.select("*", *extra_cols, F.create_map(F.lit("k"), F.lit(1)).alias("tags"))


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

from collections import Counter

import pytest

import corpus_pipeline
from cartlake.llm.token_files import read_documents
from tests.llm.corpora import generate_language_text, with_conflicting_columns
from tests.support import make_df, collect_sorted_tuples

SCHEMA = "doc_id long, text string, lang string, source string"
QUESTION = generate_language_text("aa", 15, seed=999)


def write_tables(spark, data_dir, rows) -> str:
    with_conflicting_columns(make_df(spark, SCHEMA, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = make_df(spark, "item_id long, text string", [(0, QUESTION)])
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_applies_all_stages_and_resumes_after_interruption(
    spark, tmp_path, monkeypatch
):
    clean_rows = [
        (n, generate_language_text(lang, 80, n), lang, "xy"[n % 2])
        for n, lang in enumerate(["aa", "bb"] * 15)
    ]
    clean_rows += [
        (30, generate_language_text("aa", 80, 30), None, None),
        (None, generate_language_text("bb", 80, 31), "bb", "y"),
    ]
    dropped_by_stage = {
        "language_id": [
            (40, None, "aa", "x"),
            (41, "", None, "x"),
            (42, "1 2 3", "aa", "x"),
        ],
        "jaccard_join": [clean_rows[0], (43, clean_rows[1][1].upper(), "bb", "x")]
        + [(44, f"{clean_rows[2][1]} kamo", "aa", "x")],
        "decontamination": [
            (45, f"{generate_language_text('aa', 80, 45)} {QUESTION}", "aa", "x")
        ],
    }
    remaining = clean_rows + [row for rows in dropped_by_stage.values() for row in rows]
    data_dir = write_tables(spark, tmp_path, remaining)
    output_dir = str(tmp_path / "output")

    def raise_interrupt(*_):
        raise InterruptedError("stopped by the test")

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:3], (stages[3][0], raise_interrupt)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, output_dir)
    completed_stage_stubs = [(name, raise_interrupt) for name, _ in stages[:3]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", completed_stage_stubs + stages[3:])
    index_df = corpus_pipeline.run(spark, data_dir, output_dir)

    columns = spark.read.parquet(f"{data_dir}/documents.parquet").columns
    remaining = Counter(remaining)
    for name, rows in dropped_by_stage.items():
        stage_df = spark.read.parquet(f"{output_dir}/{name}")
        remaining = remaining - Counter(rows)
        assert (
            stage_df.columns == columns
            and Counter(collect_sorted_tuples(stage_df, *columns[:4])) == remaining
        )
    mixed_df = spark.read.parquet(f"{output_dir}/source_mixing")
    source_counts = Counter(
        source for (source,) in collect_sorted_tuples(mixed_df, "source")
    )
    assert (
        source_counts[None] == 3
        and abs(source_counts["y"] - 2 * source_counts["x"]) <= 2
    )
    assert index_df.first()["folder"].startswith(f"{output_dir}/tokens-")
    stored_df = read_documents(spark, index_df.first()["folder"])
    assert (
        collect_sorted_tuples(stored_df, "doc_id")
        == collect_sorted_tuples(index_df, "doc_id")
        == collect_sorted_tuples(mixed_df, "doc_id")
    )


@pytest.mark.parametrize("table", ["documents", "benchmark"])
def test_resume_fails_when_input_changes(spark, tmp_path, monkeypatch, table):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs_df, sf_dir: docs_df)]
    )
    data_dir = write_tables(spark, tmp_path, [(1, "a", "aa", "x")])
    output_dir = f"{tmp_path}/output"
    assert corpus_pipeline.run(spark, data_dir, output_dir).count() == 1
    table_path = f"{data_dir}/{table}.parquet"
    spark.read.parquet(table_path).write.mode("append").parquet(table_path)
    with pytest.raises(FileExistsError, match="other input"):
        corpus_pipeline.run(spark, data_dir, output_dir)


def test_all_stages_handle_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()

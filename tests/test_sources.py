import math
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cartlake.datasets import DATE, LONG, PAYMENTS, TEXT, build_schema
from cartlake.sources import keyed
from cartlake.sources.changes import ChangeCounts, plan_restatement, plan_upsert
from cartlake.sources.compaction import compact
from cartlake.sources.daily import DailyTable, MissingPartitionError
from cartlake.sources.dated_files import DatedFiles
from cartlake.sources.lake import read_feed
from cartlake.sources.storage import Storage
from cartlake.workspace import (
    release_materialized,
    materialize,
    shared_folder,
    short_lived_results,
)
from tests.support import (
    assert_same_rows,
    timestamp_at,
    day,
    make_df,
    append_raw_rows,
    make_row,
    settings,
    list_part_files,
    collect_sorted_tuples,
    unreadable,
)

SCHEMA = build_schema(key=TEXT, value=LONG, partition_date=DATE)
ROWS = [("a", 1, day(0)), ("b", 2, day(1)), ("c", 3, day(2))]


@pytest.fixture
def rows_of(spark):
    return lambda *rows: make_df(
        spark, "key string, value bigint, partition_date date", rows
    )


@pytest.fixture
def table(lake, rows_of):
    seeded_table = lake.table("things", SCHEMA)
    seeded_table.append(rows_of(*ROWS))
    return seeded_table


@pytest.fixture
def stop_while_publishing(monkeypatch):
    """Interrupt the next overwrite at the worst point: old rows deleted, new rows not written."""
    overwrite = DailyTable._overwrite

    def truncate_partitions_and_fail(self, rows, days, arrange):
        monkeypatch.undo()
        overwrite(self, rows.limit(0), days)
        raise InterruptedError

    monkeypatch.setattr(DailyTable, "_overwrite", truncate_partitions_and_fail)


def test_read_latest_opens_only_the_max_date_partition(table, rows_of):
    table.append(rows_of(("old", 0, day(-5))))
    # These invalid entries and the corrupt file are synthetic test data.
    for name in ("zz.parquet", "partition_date=2099-02-30", "partition_date=soon"):
        Path(table.path, name).write_text("stray")
    Path(table.day_path(day(0)), "corrupt.parquet").write_text("corrupt")
    assert collect_sorted_tuples(table.read_latest()) == [ROWS[2]]


def test_missing_partitions_raise_descriptive_errors(spark, lake, table):
    with pytest.raises(MissingPartitionError, match="no daily partition"):
        lake.bronze(PAYMENTS).read_latest()
    with pytest.raises(MissingPartitionError, match="holds no payments"):
        read_feed(spark, lake.root, PAYMENTS)
    with pytest.raises(MissingPartitionError, match=str(day(9))):
        table.require([day(0), day(9)])


def test_append_keeps_duplicates_matches_columns_by_name_and_reports_totals(
    spark, table, rows_of
):
    files_before = list_part_files(table.path)
    assert (
        table.append_to_day(make_df(spark, "value int, key string", [(1, "a")]), day(0))
        == 2
    )
    counts_df = table.append_and_count(rows_of(ROWS[0], ("d", 4, day(3))).drop("value"))
    table.append(rows_of(ROWS[0]))
    assert collect_sorted_tuples(counts_df) == [(day(0), 1, 3), (day(3), 1, 1)]
    assert collect_sorted_tuples(table.read([day(0)])) == [ROWS[0]] * 3 + [
        ("a", None, day(0))
    ]
    assert files_before < list_part_files(table.path)
    with pytest.raises(ValueError, match="colour"):
        table.append(rows_of(*ROWS).withColumn("colour", F.lit("red")))


def test_append_ignores_uncommitted_files_from_killed_write(table, rows_of):
    uncommitted_path = f"{table.path}/_temporary/0/task_202403040000_0001_m_000000"
    rows_of(("d", 4, day(0))).write.partitionBy("partition_date").parquet(
        uncommitted_path
    )
    table.append(rows_of(("d", 4, day(0))))
    assert collect_sorted_tuples(table.read()) == [*ROWS, ("d", 4, day(0))]


def test_replace_overwrites_or_truncates_only_target_partitions(spark, table, rows_of):
    untouched_files = list_part_files(table.day_path(day(1)))
    for _ in range(2):
        table.replace(
            rows_of(("z", 9, day(2)), ("y", 8, day(1))), [day(0), day(2), day(4)]
        )
        assert collect_sorted_tuples(table.read()) == [ROWS[1], ("z", 9, day(2))]
    assert table.days() == [day(0), day(1), day(2), day(4)]
    assert list_part_files(table.day_path(day(1))) == untouched_files
    assert_same_rows(spark.read.parquet(table.path), table.read())


def test_rewrite_failing_before_publish_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "value", F.raise_error("stopped").cast("bigint")
    )
    with pytest.raises(Exception, match="stopped"):
        table.rewrite(failing_df, table.days())
    table.recover()
    assert collect_sorted_tuples(table.read()) == ROWS


@pytest.mark.usefixtures("stop_while_publishing")
def test_rewrite_interrupted_during_publish_is_readable_and_recovered_by_next_write(
    spark, table, rows_of
):
    with pytest.raises(InterruptedError):
        table.rewrite(
            table.read().withColumn("value", -F.col("value")), [day(0), day(1)]
        )
    expected = [("a", -1, day(0)), ("b", -2, day(1)), ROWS[2]]
    assert collect_sorted_tuples(table.read()) == expected
    for value in (4, 5):
        table.append(rows_of(("d", value, day(0))))
        expected.append(("d", value, day(0)))
        assert (
            collect_sorted_tuples(spark.read.parquet(table.path))
            == collect_sorted_tuples(table.read())
            == expected
        )


def test_append_splits_only_skewed_partitions_into_multiple_files(spark, table):
    partition_col = (
        F.when(F.col("id") < 8, day(7)).otherwise(day(8)).alias("partition_date")
    )
    skewed_df = spark.range(40_000, numPartitions=8).select(
        F.col("id").alias("value"), partition_col
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}):
        table.append(skewed_df)
    assert len(table.files(day(7))) == 1 and len(table.files(day(8))) >= 4


@pytest.mark.parametrize("renames", range(1, 7))
def test_append_once_is_atomic_and_idempotent_when_interrupted(
    table, rows_of, monkeypatch, renames
):
    rename = Storage.rename
    completed_renames = []
    batch = [ROWS[0], ("d", 4, day(3))]

    def fail_after_nth_rename(*args):
        completed_renames.append(rename(*args))
        if len(completed_renames) == renames:
            raise InterruptedError

    monkeypatch.setattr(Storage, "rename", fail_after_nth_rename)
    with pytest.raises(InterruptedError):
        table.append_once(rows_of(*batch), "loads/1", "a note")
    is_committed = table.receipt_notes("loads") == ["a note"]
    assert collect_sorted_tuples(table.read()) == sorted(ROWS + batch * is_committed)
    for _ in range(2):
        table.append_once(rows_of(*batch), "loads/1", "a note")
    assert collect_sorted_tuples(table.read()) == sorted(ROWS + batch)


def test_upserts_are_append_only_and_compaction_drops_superseded_rows(
    lake, rows_of, monkeypatch
):
    monkeypatch.setattr(keyed, "BATCHES_PER_COMPACTION", 3)
    table = lake.keyed_table("things", SCHEMA, "partition_date", ["key"], index="key")
    max_value_row = F.max_by(F.struct(*SCHEMA.names), "value")
    plan_upsert(table, rows_of(*ROWS), max_value_row).apply()
    files_before = list_part_files(table.path)
    incoming_df = rows_of(
        ("a", 5, day(3)), ("a", 4, day(2)), ("b", 0, day(0)), (None, 7, day(2))
    )
    with unreadable(table.log.day_path(day(2))):
        assert plan_upsert(table, incoming_df, max_value_row).apply() == ChangeCounts(
            1, 1
        )
    assert not plan_upsert(table, incoming_df, max_value_row)
    assert collect_sorted_tuples(table.read()) == [
        ("a", 5, day(3)),
        *ROWS[1:],
        (None, 7, day(2)),
    ]
    assert files_before < list_part_files(table.path)

    for value in (8, 9):
        updates = [("a", value, day(0)), (None, value, day(2))]
        assert plan_upsert(
            table, rows_of(*updates), max_value_row
        ).apply() == ChangeCounts(updated=2)
        assert collect_sorted_tuples(table.read()) == [
            updates[0],
            *ROWS[1:],
            updates[1],
        ]
        assert table.log.read().count() == (4 if value == 8 else 8)


def test_existing_daily_table_can_be_used_as_keyed_table(lake, table, rows_of):
    keyed_table = lake.keyed_table(
        "things", SCHEMA, "partition_date", ["key"], index="key"
    )
    max_value_row = F.max_by(F.struct(*SCHEMA.names), "value")
    plan_upsert(keyed_table, rows_of(("a", 5, day(0))), max_value_row).apply()
    assert collect_sorted_tuples(keyed_table.read()) == [("a", 5, day(0)), *ROWS[1:]]


def test_restatement_inserts_updates_and_deletes(table, rows_of):
    restated_rows = [("b", 5, day(1)), ("d", 4, day(1))]
    changes = plan_restatement(
        table, ["key"], table.read([day(0), day(1)]), rows_of(*restated_rows)
    )
    assert collect_sorted_tuples(changes.preview()) == sorted([*restated_rows, ROWS[2]])
    assert collect_sorted_tuples(table.read()) == ROWS
    assert changes.apply() == ChangeCounts(1, 1, 1)
    assert collect_sorted_tuples(table.read()) == sorted([*restated_rows, ROWS[2]])


def test_compaction_rewrites_only_fragmented_partitions(table, rows_of):
    table.append(rows_of(ROWS[0]))
    untouched_files = list_part_files(table.day_path(day(1)))
    assert compact(table) == [day(0)]
    assert compact(table) == []
    assert collect_sorted_tuples(table.read()) == [ROWS[0], *ROWS]
    assert len(table.files(day(0))) == 1
    assert list_part_files(table.day_path(day(1))) == untouched_files


def test_compaction_splits_large_partition_into_evenly_sized_files(spark, table):
    df = spark.range(40_000, numPartitions=20).selectExpr(
        "md5(string(id)) key", "id value"
    )
    table.append_to_day(df, day(5))
    target_bytes = sum(file.size for file in table.files(day(5))) // 4 + 1
    compact(table, target_bytes)
    sizes = [file.size for file in table.files(day(5))]
    assert (
        len(sizes) == 4
        and 0.8 * target_bytes < min(sizes) <= max(sizes) < 1.1 * target_bytes
    )
    assert_same_rows(table.read([day(5)]).drop("partition_date"), df)


@pytest.mark.usefixtures("stop_while_publishing")
def test_compaction_resumes_without_losing_or_duplicating_rows(spark, table, rows_of):
    table.append(rows_of(*ROWS))
    with pytest.raises(InterruptedError):
        compact(table)
    compact(table)
    assert collect_sorted_tuples(spark.read.parquet(table.path)) == sorted(ROWS * 2)
    assert [len(table.files(partition_date)) for partition_date in table.days()] == [
        1,
        1,
        1,
    ]


def test_compaction_keeps_original_files_on_row_count_mismatch(
    table, rows_of, monkeypatch
):
    table.append(rows_of(*ROWS))
    files_before = list_part_files(table.path)
    counts_df = table.row_counts()
    monkeypatch.setattr(
        table, "row_counts", lambda days: counts_df.withColumn("row_count", F.lit(9))
    )
    with pytest.raises(RuntimeError, match="no file was replaced"):
        compact(table)
    assert files_before <= list_part_files(table.path)
    assert collect_sorted_tuples(table.read()) == sorted(ROWS * 2)


def test_dated_files_round_trip_and_import_is_idempotent(
    spark, lake, tmp_path, odd_dir
):
    payments_df = read_feed(spark, odd_dir, PAYMENTS)
    source = DatedFiles(spark, str(tmp_path / "dated"), PAYMENTS)
    source.write(payments_df)
    assert "partition_date" not in pd.read_parquet(
        tmp_path / "dated" / f"{day(10)}.parquet"
    )
    for _ in range(2):
        source.import_into(lake.bronze(PAYMENTS))
        assert_same_rows(lake.bronze(PAYMENTS).read(), payments_df)
    with pytest.raises(FileExistsError):
        source.write(payments_df)


def test_append_and_import_preserve_all_rows_in_table_with_dated_files(spark, lake):
    table = lake.bronze(PAYMENTS)
    existing_rows = [
        make_row(PAYMENTS, f"old{n}", timestamp_at(n % 2)) for n in range(100)
    ]
    table.dated_files.write(make_df(spark, PAYMENTS, existing_rows))
    new_rows = [make_row(PAYMENTS, f"new{n}", timestamp_at(1)) for n in range(5)]
    assert table.append_to_day(make_df(spark, PAYMENTS, new_rows), day(1)) == 55
    for expected_dates in ([day(0), day(1)], []):
        assert read_feed(spark, lake.root, PAYMENTS).count() == 105
        assert table.dated_files.import_into(table) == expected_dates
    assert_same_rows(
        table.partitions.read(), make_df(spark, PAYMENTS, existing_rows + new_rows)
    )
    assert table.read_latest().count() == 55

    dated_file = Path(table.dated_files.day_path(day(1)))
    modified_pdf = pd.concat([pd.read_parquet(dated_file)] * 2)
    dated_file.with_name(f".{dated_file.name}.crc").write_bytes(b"")
    modified_pdf.to_parquet(dated_file)
    with pytest.raises(FileExistsError, match="differs from the one imported"):
        table.read()


def test_replacing_partition_also_replaces_its_dated_file(spark, lake):
    table = lake.bronze(PAYMENTS)
    table.dated_files.write(
        make_df(spark, PAYMENTS, [make_row(PAYMENTS, "dated")]), as_folders=True
    )
    assert Path(table.dated_files.day_path(day(0))).is_dir()
    append_raw_rows(lake, PAYMENTS, make_row(PAYMENTS, "appended"))
    table.replace(make_df(spark, PAYMENTS, [make_row(PAYMENTS, "only")]), [day(0)])
    assert collect_sorted_tuples(table.read(), "payment_id") == [("only",)]


def test_imports_dated_files_written_by_pandas(spark, lake, tmp_path):
    source_dir = tmp_path / "dated"
    source_dir.mkdir()
    payment = make_row(PAYMENTS, "y1", timestamp_at(6), amount=math.inf)
    nanos_pdf = pd.DataFrame([payment]).drop(columns="partition_date")
    nanos_pdf["created_at"] = pd.Timestamp("2024-03-10 02:30:00.123456789")
    for name in (day(6), "2024-02-30", "zz"):
        nanos_pdf.to_parquet(source_dir / f"{name}.parquet", index=False)
    pd.DataFrame([]).to_parquet(source_dir / f"{day(7)}.parquet", index=False)

    source = DatedFiles(spark, str(source_dir), PAYMENTS)
    bronze = lake.bronze(PAYMENTS)
    micros_row = make_row(PAYMENTS, "y2", timestamp_at(8, micros=1))
    source.write(make_df(spark, PAYMENTS, [micros_row]))
    assert source.import_into(bronze, [day(7)]) == bronze.days() == [day(7)]
    assert source.import_into(bronze) == [day(6), day(8)]
    truncated_row = payment | {"created_at": datetime(2024, 3, 10, 2, 30, 0, 123456)}
    assert_same_rows(
        bronze.read(), make_df(spark, PAYMENTS, [truncated_row, micros_row])
    )


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert collect_sorted_tuples(materialized_df) == [(0,), (1,), (2,)]
    shared_dir = shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in file for file in materialized_df.inputFiles())


def test_short_lived_results_cleans_up_only_files_created_in_scope(spark):
    def all_exist(files):
        return all(Path(urlparse(file).path).exists() for file in files)

    unscoped_files = materialize(spark.range(3)).inputFiles()
    with short_lived_results(spark):
        scoped_files = materialize(spark.range(3)).inputFiles()
        assert all_exist(scoped_files)
    assert all_exist(unscoped_files) and not all_exist(scoped_files)


def test_cleanup_deletes_only_application_owned_temp_files(spark, tmp_path):
    materialized_df = materialize(spark.range(3))
    materialized_dir = Path(urlparse(materialized_df.inputFiles()[0]).path).parent
    release_materialized(materialized_df)
    Storage(spark, str(tmp_path)).remove_temporary(str(tmp_path))
    assert tmp_path.exists() and not materialized_dir.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///x/"}
    )
    assert shared_folder(configured_spark) == "hdfs:///x"


@pytest.mark.parametrize("name", ["", "..", "reports/../..", "/etc"])
def test_lake_path_rejects_empty_names_and_path_traversal(lake, name):
    with pytest.raises(ValueError, match="not a table name"):
        lake.path(name)

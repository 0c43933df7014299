"""Test that warehouse tables remain consistent across failures and restarts."""

from collections import Counter
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reelwright.sources.ledger import CommitLog
from reelwright.sources.warehouse import (
    RETAINED_VERSIONS,
    DayTable,
    KeyedTable,
    Warehouse,
)
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    reopen_warehouse,
    collect_rows,
)

MONDAY = date(2018, 12, 17)
TUESDAY = date(2018, 12, 18)


def test_table_can_be_replaced_from_itself(spark, warehouse):
    stored_df = warehouse.replace("counter", spark.range(1))
    for _ in range(RETAINED_VERSIONS + 1):
        stored_df = warehouse.replace(
            "counter", stored_df.withColumn("id", F.col("id") + 1)
        )
    expected = [(RETAINED_VERSIONS + 1,)]
    assert (
        collect_rows(spark.sql(f"SELECT * FROM {warehouse.qualified('counter')}"))
        == expected
    )
    assert collect_rows(reopen_warehouse(warehouse).read("counter")) == expected


def test_sorted_id_pairs_compress_to_under_one_byte_per_row(spark, warehouse):
    other_id = F.col("id") * 61 + F.pmod(F.xxhash64("id"), F.lit(16))
    pairs_df = spark.range(0, 100_000, 1, 1).select(F.lit(7).cast("bigint"), other_id)
    stored_df = warehouse.replace("pairs", pairs_df.toDF("id", "other_id"))
    (path,) = stored_df.inputFiles()
    assert (
        collect_rows(stored_df)
        == collect_rows(pq.read_table(path))
        == collect_rows(pairs_df)
    )
    assert Path(urlparse(path).path).stat().st_size < 80_000


def test_replace_allows_schema_change(spark, warehouse):
    warehouse.replace("report", spark.range(1))
    replaced_df = warehouse.replace(
        "report", make_df(spark, [("a", 2)], "x string, y int")
    )
    assert collect_rows(replaced_df) == [("a", 2)]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    failing_col = F.when(F.col("id") == 77, F.raise_error("made-up failure")).otherwise(
        F.col("id")
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        warehouse.replace("numbers", spark.range(100).withColumn("id", failing_col))
    assert_same_rows(
        collect_rows(reopen_warehouse(warehouse).read("numbers")), [(0,), (1,)]
    )


def test_two_folders_cannot_share_a_database(spark, warehouse, tmp_path):
    assert (
        Warehouse(spark, f"{warehouse.folder}/", warehouse.database).folder
        == warehouse.folder
    )
    Warehouse(spark, tmp_path / "a b", "spaced")
    with pytest.raises(ValueError, match="belongs to"):
        Warehouse(spark, tmp_path, "spaced")


def test_day_partitions_are_appended_and_overwritten_independently(spark, warehouse):
    table, schema = DayTable(warehouse, "days", "n int"), "n int, day date"
    table.append(make_df(spark, [(1, MONDAY), (2, TUESDAY)], schema))
    table.append(make_df(spark, [(3, MONDAY)], schema))
    table.replace_partitions(make_df(spark, [(4, TUESDAY)], schema))
    table = DayTable(reopen_warehouse(warehouse), "days", "n int")
    assert_same_rows(
        collect_rows(table.read()), [(1, MONDAY), (3, MONDAY), (4, TUESDAY)]
    )
    assert all(path.endswith(".orc") for path in table.read(MONDAY).inputFiles())
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(table.read(MONDAY))
    table.replace_day(MONDAY, make_df(spark, [], "n int"))
    assert collect_rows(table.read()) == [(4, TUESDAY)]


def test_upserts_merge_rows_and_track_batch_ids(spark, warehouse):
    def sum_counts(old, new):
        return new.withField("n", old["n"] + new["n"])

    schema = "key string, n int"
    initial_df = make_df(spark, [("a", 1), ("b", 2), ("c", None)], schema)
    KeyedTable(warehouse, "totals", schema, ["key"]).merge(
        initial_df, sum_counts, batch="day 1/*"
    )
    table = KeyedTable(reopen_warehouse(warehouse), "totals", schema, ["key"])
    assert table.has_batch("day 1/*") and not table.has_batch("day *")
    table.merge(make_df(spark, [("b", 5), ("d", 7)], schema), sum_counts)
    assert_same_rows(
        collect_rows(table.read()), [("a", 1), ("b", 7), ("c", None), ("d", 7)]
    )
    assert "Exchange" not in get_physical_plan(table.read().groupBy("key").count())


def get_data_file_mtimes(warehouse: Warehouse) -> dict[Path, int]:
    folder = Path(urlparse(warehouse.folder).path)
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}


def test_small_upsert_writes_only_changed_row(spark, warehouse):
    table = KeyedTable(warehouse, "totals", "id bigint, n int", ["id"])
    table.merge(spark.range(1000).withColumn("n", F.lit(1)))
    before = get_data_file_mtimes(warehouse)
    table.merge(make_df(spark, [(7, 5)], "id bigint, n int"))
    after = get_data_file_mtimes(warehouse)
    assert before.items() <= after.items()
    assert (
        sum(pq.read_metadata(path).num_rows for path in after.keys() - before.keys())
        == 1
    )
    totals_query = f"SELECT count(*), sum(n) FROM {warehouse.qualified('totals')}"
    assert collect_rows(spark.sql(totals_query)) == [(1000, 1004)]


def test_deltas_survive_restarts_crashes_and_compactions(spark, warehouse, monkeypatch):
    def sum_counts(old, new):
        return new.withField("n", old["n"] + new["n"])

    def upsert(changes: dict) -> None:
        table = KeyedTable(
            reopen_warehouse(warehouse), "totals", "n int, id bigint", ["id"]
        )
        table.merge(make_df(spark, changes.items(), "id bigint, n int"), sum_counts)

    def fail_commit(*args):
        raise InterruptedError

    monkeypatch.setattr("reelwright.sources.warehouse.MAX_DELTAS", 2)
    expected = Counter(dict.fromkeys(range(100), 1))
    upsert(expected)
    for changes in ({1: 1, 200: 1}, {1: 2}, {}, {200: 3}, {2: 4}, {1: 5, 2: 6}):
        if 2 in changes:
            with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
                patch.setattr(CommitLog, "record", fail_commit)
                upsert({3: 1000})
        upsert(changes)
        expected.update(changes)
        stored_df = reopen_warehouse(warehouse).read("totals").select("id", "n")
        assert_same_rows(collect_rows(stored_df), expected.items())


def test_point_lookup_prunes_to_one_bucket(spark, warehouse):
    warehouse.replace_bucketed("lookups", spark.range(99), "id", 4)
    assert warehouse.replace_bucketed("lookups", spark.range(50), "id", 4).count() == 50
    lookup_df = warehouse.read("lookups").where(F.col("id") == 7).groupBy("id").count()
    assert "SelectedBucketsCount: 1 out of 4" in get_physical_plan(lookup_df)
    assert collect_rows(lookup_df) == [(7, 1)]


def test_replace_folder_overwrites_in_place(spark, warehouse):
    warehouse.replace_folder("fixed", spark.range(9), "id bigint").count()
    assert collect_rows(
        warehouse.replace_folder("fixed", spark.range(1), "id bigint")
    ) == [(0,)]
    assert collect_rows(spark.read.parquet(f"{warehouse.folder}/fixed")) == [(0,)]

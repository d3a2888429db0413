"""Tests for versioned tables, upsert tables and the database sink."""

import re
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import (
    col,
    input_file_name,
    lit,
    raise_error,
    regexp_extract,
    when,
)

from rentlens.operators.lookups import BROADCAST_LIMIT_SETTING, create_local_table
from rentlens.plans.ingest import LandingTable
from rentlens.session import checkpoint_dataframe, make_temp_path, get_checkpoint_dir
from rentlens.sources import keyed, tables
from rentlens.sources.json_records import read_json_records, write_json_records
from rentlens.sources.keyed import UpsertTable
from tests.support import (
    configured,
    get_physical_plan,
    make_sighting,
    sightings,
    collect_sorted_tuples,
)

SPARK_EXCEPTIONS = (Py4JJavaError, PySparkException)


def _load(spark, *rows):
    return create_local_table(spark, rows, "id bigint, turn int, price double")


def _create_failing_df(spark):
    price = when(col("id") == 7, raise_error("stopped")).otherwise(0.0)
    return spark.range(8, numPartitions=8).select(
        "id", lit(9).alias("turn"), price.alias("price")
    )


def test_table_can_be_overwritten_from_itself(spark, tmp_path):
    path = str(tmp_path / "numbers")
    original_df = tables.write_table(spark.range(3), path)
    tables.write_table(original_df.select((col("id") * 2).alias("twice")), path)
    assert collect_sorted_tuples(tables.read_table(spark, path)) == [(0,), (2,), (4,)]
    assert collect_sorted_tuples(original_df) == [(0,), (1,), (2,)]
    assert len(tables.list_unreferenced_dirs(spark, path)) == 1


def test_failed_write_preserves_previous_version(spark, tmp_path):
    tables.write_table(_load(spark, (1, 1, 10.0)), str(tmp_path))
    with pytest.raises(SPARK_EXCEPTIONS):
        tables.write_table(_create_failing_df(spark), str(tmp_path))
    assert collect_sorted_tuples(tables.read_table(spark, str(tmp_path))) == [
        (1, 1, 10.0)
    ]


def test_concurrent_write_conflict_fails_later_commit(spark, tmp_path):
    path = str(tmp_path)
    with pytest.raises(FileExistsError):
        tables.publish_version(
            spark,
            path,
            lambda _: tables.write_json_document(spark, path, {"writer": "faster"}),
        )
    assert tables.read_json_document(spark, path) == {"writer": "faster"}


def test_intermediate_results_are_stored_in_checkpoint_dir(spark):
    checkpoint_path = (
        checkpoint_dataframe(spark.range(3))
        ._jdf.queryExecution()
        .analyzed()
        .rdd()
        .getCheckpointFile()
        .get()
    )
    assert get_checkpoint_dir(spark).removeprefix("file:") in checkpoint_path
    assert make_temp_path(spark, "x").startswith(get_checkpoint_dir(spark))


def test_upserts_match_reference_dict_before_and_after_compaction(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"], ["turn"])
    expected = {key: (key, 0, 1.0) for key in range(5)}
    table.create(_load(spark, *expected.values()))
    table.create(_load(spark, (99, 0, 0.0)))
    loads = [
        [(1, 2, 5.0), (1, 3, None)],
        [(1, 1, 6.0), (8, 1, 7.0)],
        [],
        [(8, 1, 8.0), (2, 5, 9.0)],
        [(2, 4, 0.0)],
    ]
    folder_counts = []
    for load in loads:
        table.upsert(_load(spark, *load))
        for row in load:
            expected[row[0]] = max(
                row, expected.get(row[0], row), key=lambda candidate: candidate[1]
            )
        assert collect_sorted_tuples(table.read()) == sorted(expected.values())
        folder_counts.append(
            len(tables.require_current_version(spark, table.path).folders)
        )
    assert folder_counts == [2, 3, 4, 5, 1]
    assert collect_sorted_tuples(
        table.read_keys(_load(spark, (8, 0, 0.0), (77, 0, 0.0)))
    ) == [expected[8]]


@pytest.mark.parametrize("broadcast_limit", [1 << 20, 0], ids=["broadcast", "shuffled"])
@pytest.mark.parametrize(
    ("order", "keep_first", "prices"),
    [
        (["turn"], False, [1, 2, 2, 1, 2]),
        (["turn"], True, [2, 1, 1, 1, 2]),
        ([], True, [1, 1, 1, 1, 2]),
    ],
    ids=["last by turn", "first by turn", "first load"],
)
def test_read_scans_value_columns_once(
    spark, tmp_path, order, keep_first, prices, broadcast_limit
):
    table = UpsertTable(spark, str(tmp_path), ["id"], order, keep_first)
    table.create(_load(spark, *[(key, 5, 1.0) for key in range(4)]).coalesce(1))
    table.upsert(_load(spark, (0, None, 2.0), (1, 5, 2.0), (2, 6, 2.0), (4, 0, 2.0)))
    with configured(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        current_df = table.read()
    assert (
        len(re.findall(r"ReadSchema: struct<[^>]*price", get_physical_plan(current_df)))
        == 2
    )
    assert collect_sorted_tuples(current_df, "id", "price") == list(enumerate(prices))


def test_small_loads_are_compacted_without_rewriting_base(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_PENDING_LOADS", 2)
    table = UpsertTable(spark, str(tmp_path), ["id"])
    table.create(_load(spark, *[(key, 0, 0.0) for key in range(10)]))
    [base_dir] = tables.require_current_version(spark, table.path).folders
    for load_number in (1, 2, 3):
        table.upsert(_load(spark, (load_number % 2, load_number, 1.0)))
    assert tables.require_current_version(spark, table.path).folders[:-1] == [base_dir]
    assert collect_sorted_tuples(table.read().filter("turn > 0")) == [
        (0, 2, 1.0),
        (1, 3, 1.0),
    ]


def test_failed_and_replayed_upserts_leave_table_unchanged(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"])
    table.upsert(_load(spark, (1, 1, 10.0)), batch=("feed", 0))
    with pytest.raises(SPARK_EXCEPTIONS):
        table.upsert(_create_failing_df(spark), batch=("feed", 1))
    table.upsert(_load(spark, (1, 1, 99.0)), batch=("feed", 0))
    assert collect_sorted_tuples(table.read()) == [(1, 1, 10.0)]
    table.upsert(_load(spark, (1, 1, 11.0)), batch=("other feed", 0))
    assert collect_sorted_tuples(table.read()) == [(1, 1, 11.0)]


def test_json_round_trip_preserves_values_and_types(spark, tmp_path):
    rows = [
        (2**63 - 1, 0.1 + 0.2, "2024-01-01", []),
        (-1, 5e-324, 'a\r\n"b" 🌙', ["", None]),
        (0, None, "", None),
    ]
    df = create_local_table(
        spark, rows, "id bigint, size double, text string, tags array<string>"
    )
    write_json_records(df, str(tmp_path))
    assert collect_sorted_tuples(
        read_json_records(spark, str(tmp_path)).drop("record")
    ) == collect_sorted_tuples(df)


def test_small_load_does_not_read_or_rewrite_base(spark, tmp_path):
    landing = LandingTable(spark, str(tmp_path))
    landing.load(
        sightings(
            spark,
            *[make_sighting(listing_id, pos=listing_id) for listing_id in range(50)],
        )
    )
    contents = {file: file.read_bytes() for file in tmp_path.glob("data-*/*.parquet")}
    # Temporarily corrupt the base files so the load fails if it reads them.
    for file in contents:
        file.write_bytes(b"unreadable")
    landing.load(sightings(spark, make_sighting(7, "b.json", price="£7")))
    for file, content in contents.items():
        file.write_bytes(content)
    assert tables.get_current_version(spark, str(tmp_path)).note["rows"] == [50, 1]
    assert landing.read().count() == 50 and collect_sorted_tuples(
        landing.read().filter("price = '£7'"), "id"
    ) == [(7,)]


def test_key_lookup_prunes_buckets(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"], bucket_rows=100)
    table.create(spark.range(2000).withColumn("value", lit("old")))
    table.upsert(spark.range(1990, 2190).withColumn("value", lit("new")))
    result_df = table.read_keys(
        create_local_table(spark, [(5,), (1995,), (-1,)], "id int")
    )
    assert collect_sorted_tuples(result_df) == [(5, "old"), (1995, "new")]
    assert len(result_df.inputFiles()) <= 6 < 32 <= len(table.read().inputFiles())
    assert collect_sorted_tuples(table.read().groupBy("value").count()) == [
        ("new", 200),
        ("old", 1990),
    ]
    assert tables.list_unreferenced_dirs(spark, str(tmp_path)) == []
    table.upsert(result_df.limit(0), batch=("idle", 0))
    assert tables.get_current_version(spark, str(tmp_path)).number == 2


def _count_rows_per_writer(table: UpsertTable) -> list[int]:
    writer_id = regexp_extract(input_file_name(), r"part-(\d+)", 1).alias("writer")
    return [
        row_count
        for _, row_count in table.read()
        .select(writer_id)
        .groupBy("writer")
        .count()
        .collect()
    ]


def test_each_task_writes_at_most_one_bucket(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"], bucket_rows=1000)
    table.create(spark.range(12_000))
    assert max(_count_rows_per_writer(table)) <= 1000


def test_large_bucket_is_split_across_tasks_without_breaking_lookups(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"], bucket_rows=4000, task_rows=1000)
    table.upsert(spark.range(12_000))
    assert max(_count_rows_per_writer(table)) <= 1000
    assert (
        collect_sorted_tuples(table.read_keys(spark.range(5, 7))) == [(5,), (6,)]
        and table.read().count() == 12_000
    )


def _get_upsert_plan(table: UpsertTable, updates_df) -> str:
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as parquet_spy:
        table.upsert(updates_df)
    return get_physical_plan(parquet_spy.call_args.args[0]._df)


@pytest.mark.parametrize("keep_first", [False, True])
def test_large_load_is_deduplicated_in_write_tasks_with_single_shuffle(
    spark, tmp_path, keep_first
):
    table = UpsertTable(
        spark,
        str(tmp_path),
        ["id"],
        ["turn"],
        keep_first,
        bucket_rows=400,
        task_rows=200,
    )
    plan = _get_upsert_plan(
        table, spark.range(1200).selectExpr("id % 600 AS id", "id AS turn")
    )
    assert plan.count("Exchange") == 1 and "hashpartitioning" not in plan
    assert max(_count_rows_per_writer(table)) <= 100
    assert collect_sorted_tuples(table.read()) == [
        (key, key if keep_first else key + 600) for key in range(600)
    ]


def test_hot_key_is_deduplicated_before_shuffle(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), ["id"], ["turn"], bucket_rows=400, task_rows=200
    )
    plan = _get_upsert_plan(
        table, spark.range(1200).selectExpr("least(id, 599) AS id", "id AS turn")
    )
    assert "WindowGroupLimit" in plan.rpartition("Exchange")[2]
    assert collect_sorted_tuples(table.read()) == [
        *((key, key) for key in range(599)),
        (599, 1199),
    ]

import gzip
import math
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.builders import sorted_rows, sorted_values
from tests.comparison import assert_same_rows
from tickerlake.session import (
    CHECKPOINT_SETTING,
    run_in_parallel,
    new_scratch_path,
    get_checkpoint_dir,
)
from tickerlake.sources.catalog import Warehouse
from tickerlake.sources.stored import PartitionedTable, MergeOnReadTable, StoredTable

# Synthetic strings that incorrect quoting, escaping or encoding would corrupt.
EDGE_CASE_TEXTS = [
    "\ufeff",
    None,
    "",
    " a ",
    "\\N",
    "\\\\n",
    "\\/",
    "a\\",
    'say "hi", ok',
    "x\ty",
    "l1\nl2\r\nl3",
    "#é😀",
]


def failing(df):
    return df.filter("assert_true(id < 0, 'stopped') IS NULL")


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "a").startswith(spark.conf.get(CHECKPOINT_SETTING))
    assert new_scratch_path(spark, "a") != new_scratch_path(spark, "a")


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_run_in_parallel_finishes_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda n: results.append(1 / n), [0, 1, 2])
    assert sorted(results) == [0.5, 1]


def test_stored_table_replaces_and_appends(spark, tmp_path):
    stored_table = StoredTable(spark, tmp_path / "t", "id bigint")
    assert not stored_table.exists() and stored_table.read().isEmpty()
    stored_table.replace(spark.range(2))
    stored_table.append(spark.range(5, 6))
    snapshot_df = stored_table.read()
    stored_table.replace(stored_table.read().filter("id > 0"))
    assert sorted_values(stored_table.read(), "id") == [1, 5]
    assert sorted_values(snapshot_df, "id") == [0, 1, 5]
    assert [Path(version_dir).name for version_dir in stored_table.superseded()] == [
        "00000001-full",
        "00000002-append",
    ]


@pytest.mark.parametrize("write", [StoredTable.replace, StoredTable.append])
def test_failed_write_preserves_existing_rows(spark, tmp_path, write):
    stored_table = StoredTable(spark, tmp_path / "t")
    stored_table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        write(stored_table, failing(spark.range(-50, 50)))
    assert sorted_values(stored_table.read(), "id") == [0, 1]


def test_uncommitted_files_are_not_read_or_reused(spark, tmp_path):
    stored_table = StoredTable(spark, tmp_path)
    stored_table.replace(spark.range(1))
    (tmp_path / "00000002-full").mkdir()
    (tmp_path / "00000002-full" / "part-0.parquet").write_text("cut off on purpose")
    stored_table.append(spark.range(7, 8))
    assert sorted_values(stored_table.read(), "id") == [0, 7]


def test_reading_non_table_directory_raises(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("hello")
    with pytest.raises(OSError, match="not a stored table"):
        StoredTable(spark, tmp_path, "id bigint").read()


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    partitioned_table = PartitionedTable(spark, tmp_path, "id bigint", "id DIV 10")
    partitioned_table.replace(spark.range(0, 30, 5))
    assert partitioned_table.merge(
        spark.range(11, 12),
        lambda existing_df, updates_df: existing_df.union(updates_df),
    ) == {1}
    assert (
        partitioned_table.merge(
            spark.range(0), lambda existing_df, updates_df: existing_df
        )
        == set()
    )
    assert sorted_values(partitioned_table.read(), "id") == [0, 5, 10, 11, 15, 20, 25]
    assert [path.name for path in tmp_path.glob("*-patch/part=*")] == ["part=1"]


def test_versions_accumulate_until_compaction_and_rows_are_preserved(spark, tmp_path):
    append_table = StoredTable(spark, tmp_path / "a")
    partitioned_table = PartitionedTable(spark, tmp_path / "p", "id bigint", "id")
    assert append_table.compact() == (0, 0)
    for n in range(4):
        append_table.append(spark.range(n % 3, n % 3 + 1, numPartitions=1))
        partitioned_table.replace_partitions(spark.range(n, n + 1))
    for stored_table, file_counts, expected_ids in [
        (append_table, (4, 1), [0, 0, 1, 2]),
        (partitioned_table, (4, 4), [0, 1, 2, 3]),
    ]:
        assert len(stored_table.versions()) == 4
        assert stored_table.compact() == file_counts
        assert (
            len(stored_table.versions()) == 1
            and sorted_values(stored_table.read(), "id") == expected_ids
        )
    assert append_table.compact() == (1, 1)
    append_table.append(spark.range(9, 10))
    assert sorted_values(append_table.read(), "id") == [0, 0, 1, 2, 9]


@pytest.mark.parametrize("listed_keys", [0, 10])
def test_merge_on_read_deduplicates_by_precedence_then_recency(
    spark, table, tmp_path, monkeypatch, listed_keys
):
    monkeypatch.setattr("tickerlake.sources.stored._MAX_LISTED_KEYS", listed_keys)
    schema = "key string, rank int, note string"
    stored_table = MergeOnReadTable(spark, tmp_path, schema, ["key"], "rank DESC")
    stored_table.revise(
        table(schema, ("a", 2, "stays"), ("it's", 1, "old"), ("c", 1, "alone"))
    )
    stored_table.revise(table(schema, ("a", 1, "late"), ("it's", 1, "new")))
    for _ in range(2):
        assert sorted_values(stored_table.read(), "note") == ["alone", "new", "stays"]
        assert sorted_values(
            stored_table.read(table("key string", ("it's",), ("it's",), ("z",))), "note"
        ) == ["new"]
        stored_table.compact()
    assert spark.read.parquet(*stored_table.versions()).count() == 3


def test_republished_table_reflects_schema_changes(spark, table):
    warehouse = Warehouse.scratch(spark)
    row_by_schema = {
        "a int": (1,),
        "a int, b int": (2, 3),
        "c int, b int": (4, 5),
        "c string, b int": ("x", 6),
    }
    for schema, row in row_by_schema.items():
        warehouse.publish_table("core", "t", table(schema, row))
        assert_same_rows(
            spark.table(warehouse.relation("core", "t")), table(schema, row)
        )


@pytest.mark.parametrize("of_loads", [False, True])
def test_table_insert_compact_truncate_and_drop(spark, of_loads):
    warehouse = Warehouse.scratch(spark)
    if of_loads:
        warehouse.attach_loads("raw", "t", "id bigint")
    for _ in range(2):
        warehouse.create_like("raw", "t", spark.range(5))
        warehouse.insert("raw", "t", spark.range(2))
    assert warehouse.compact("raw", "t").files_after == 1
    assert sorted_values(warehouse.read("raw", "t"), "id") == [0, 0, 1, 1]
    warehouse.truncate("raw", "t")
    assert sorted_values(warehouse.read("raw", "t"), "id") == []
    for _ in range(2):
        warehouse.drop("raw", "t")
        assert not warehouse.exists("raw", "t")
    warehouse.create_like("raw", "t", spark.range(5).toDF("other"))
    assert sorted_values(warehouse.read("raw", "t"), "other") == []


def test_drop_rejects_managed_table(spark):
    warehouse = Warehouse.scratch(spark)
    spark.range(1).write.saveAsTable(warehouse.relation("core", "t"))
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.drop("core", "t")
    assert sorted_values(warehouse.read("core", "t"), "id") == [0]


def test_catalog_unregisters_superseded_loads_without_deleting_files(spark):
    warehouse = Warehouse.scratch(spark)
    stored_table = warehouse.stored("raw", "t")
    for n in range(2):
        stored_table.replace(spark.range(n, n + 1))
        warehouse.attach_loads("raw", "t", "id bigint")
    assert sorted_values(warehouse.read("raw", "t"), "id") == [1]
    assert sorted_values(spark.read.parquet(*stored_table.superseded()), "id") == [0]


def test_catalog_points_to_last_successfully_published_version(spark):
    warehouse = Warehouse.scratch(spark)
    warehouse.publish_table("core", "t", spark.range(1))
    warehouse.publish_view(
        "staging", "v", ["id * 2 AS doubled"], warehouse.relation("core", "t")
    )
    warehouse.publish_table("core", "t", spark.range(4, 5))
    with pytest.raises(Exception, match="stopped"):
        warehouse.publish_table("core", "t", failing(spark.range(9)))
    assert sorted_values(
        spark.sql(f"SELECT * FROM {warehouse.relation('staging', 'v')}"), "doubled"
    ) == [8]
    assert sorted_values(
        Warehouse(spark, warehouse.root, "another_catalog_").read("core", "t"), "id"
    ) == [4]


def test_finds_tables_by_pattern(spark):
    warehouse = Warehouse.scratch(spark)
    for name in ("raw_a", "raw_market", "raw_ab", "other"):
        warehouse.publish_view("raw", name, ["id"], "range(1)")
    assert list(warehouse.find("raw", "RAW%", exclude="%MARKET%")) == [
        ("raw", "raw_a"),
        ("raw", "raw_ab"),
    ]
    assert list(warehouse.find("raw", "raw__")) == [("raw", "raw_a")]


def test_read_matching_unions_shards_across_schemas(spark):
    warehouse = Warehouse.scratch(spark)
    for layer, columns in {
        "east_1": ["1 AS a", "2 AS b"],
        "east_2": ["3 AS B"],
        "far_east_1": ["4 AS a"],
    }.items():
        warehouse.publish_view(layer, "shard", columns, "range(1)")
    shards_df = warehouse.read_matching("EAST%", "sh_rd")
    assert sorted_rows(shards_df) == [
        ("east_1", "shard", 1, 2),
        ("east_2", "shard", None, 3),
    ]

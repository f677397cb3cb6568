import random
from collections import Counter
from datetime import date
from itertools import product

import numpy as np
import pytest

from tickerlake.llm.sharding import curve_index, run_bounds, write_shards


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 5), (3, 3), (4, 3), (5, 2)])
def test_curve_index_visits_every_cell_in_unit_steps(table, axes, bits):
    columns = [f"x{axis}" for axis in range(axes)]
    grid_df = table(
        ", ".join(f"{name} int" for name in columns),
        *product(range(1 << bits), repeat=axes),
    )
    path = np.array(
        sorted(grid_df.select(curve_index(columns, bits), *columns).collect())
    )
    assert path[:, 0].tolist() == list(range(len(path)))
    assert (np.abs(np.diff(path[:, 1:], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_balanced_and_sorted_by_curve_index_under_skew(
    table, tmp_path, many_partitions
):
    choose = random.Random(0).choice
    distinct_rows = [
        (n, choose(["a", "b", "é", None]), choose([date(2024, 1, 1 + n % 28), None]))
        for n in range(660)
    ]
    rows = [*distinct_rows, *[(7, "a", date(2024, 1, 5))] * 343]
    input_df = table("id int, site string, day date", *rows).repartition(6)

    sharded_rows = (
        write_shards(input_df, f"{tmp_path}/shards", ["site", "day"], 8, ["id"])
        .orderBy("shard", "slot")
        .collect()
    )

    shard_sizes = Counter(row.shard for row in sharded_rows)
    assert Counter(row[:3] for row in sharded_rows) == Counter(rows)
    assert sorted(shard_sizes.values()) == [125] * 5 + [126] * 3
    assert [(row.shard, row.slot) for row in sharded_rows] == [
        (n, slot) for n in range(8) for slot in range(shard_sizes[n])
    ]
    assert [(row.curve_index, row.id) for row in sharded_rows] == sorted(
        (row.curve_index, row.id) for row in sharded_rows
    )
    assert max(Counter(row.run for row in sharded_rows).values()) < 250


def test_filter_on_either_dimension_skips_most_shards(spark, tmp_path):
    points_df = spark.range(4096).selectExpr(
        "pow(id % 64, 3) AS skewed", "format_string('%02d', id div 64) AS name"
    )
    bounds_df = run_bounds(
        write_shards(points_df, f"{tmp_path}/shards", points_df.columns, 16),
        points_df.columns,
    )
    assert bounds_df.filter("1000 BETWEEN min_skewed AND max_skewed").count() == 4
    assert bounds_df.filter("'50' BETWEEN min_name AND max_name").count() == 4


def test_handles_dirty_and_empty_tables(untidy, tmp_path):
    sharded_rows = write_shards(
        untidy, f"{tmp_path}/untidy", ["doc_id", "a.b"], 4
    ).collect()
    assert sorted((row.shard, row.slot) for row in sharded_rows) == [
        (0, 0),
        (0, 1),
        (1, 0),
        (2, 0),
        (2, 1),
        (3, 0),
    ]
    assert write_shards(untidy.limit(0), f"{tmp_path}/empty", ["text"], 4).count() == 0

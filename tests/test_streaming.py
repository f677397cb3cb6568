"""Check that each stream matches its batch definition after multiple micro-batches, restarts and replays."""

import os

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.builders import january_timestamp, raw, sorted_rows
from tests.comparison import assert_same_table, run_sql
from tickerlake.defaults import RUN_TIME
from tickerlake.definitions import get_sql_definition
from tickerlake.plans.maintenance.jobs import get_price_table
from tickerlake.schemas import COMPANY, PRICES, VENDOR_PAYLOADS
from tickerlake.streaming import fundamentals, prices
from tickerlake.streaming.landing import Landing


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return Landing(
        str(tmp_path / "landing"), str(tmp_path / "progress"), max_files_per_batch=1
    )


def write_landing_files(landing, *chunks):
    for chunk in chunks:
        file_index = len(os.listdir(landing.path))
        pq.write_table(chunk, f"{landing.path}/{file_index}.parquet")
        os.utime(
            f"{landing.path}/{file_index}.parquet", (1e9 + file_index, 1e9 + file_index)
        )


def shuffled_parts(table, data_dir, num_parts):
    arrow_table = pq.read_table(table.path(data_dir))
    return [
        arrow_table.take(indices)
        for indices in np.array_split(
            np.random.default_rng(0).permutation(len(arrow_table)), num_parts
        )
    ]


def stop_before_checkpoint(spark, landing, table, apply_batch):
    """Fail the stream after a batch is written but before it is checkpointed, so a restart replays it."""

    def apply_and_fail(batch_df):
        apply_batch(batch_df)
        raise RuntimeError("stopped on purpose")

    with pytest.raises(Exception, match="stopped on purpose"):
        landing.drain(spark, table, apply_and_fail)


def read_latest_version(table):
    return table.spark.read.parquet(table.versions()[-1])


def test_restart_reads_only_new_files_regardless_of_modification_time(
    spark, landing, smallest_data_dir
):
    first_chunk, second_chunk = shuffled_parts(PRICES, smallest_data_dir, 2)
    batch_sizes = []
    pq.write_table(first_chunk[:3], f"{landing.path}/written-today.parquet")
    landing.drain(spark, PRICES, lambda batch_df: batch_sizes.append(batch_df.count()))
    write_landing_files(landing, second_chunk[:5])
    for _ in range(2):
        landing.drain(
            spark, PRICES, lambda batch_df: batch_sizes.append(batch_df.count())
        )
    assert batch_sizes == [3, 5]


def test_price_merge(spark, landing, smallest_data_dir, tmp_path):
    write_landing_files(landing, *shuffled_parts(PRICES, smallest_data_dir, 3))
    path = str(tmp_path / "prices")
    stop_before_checkpoint(
        spark,
        landing,
        PRICES,
        lambda batch_df: prices.merge_bars(get_price_table(spark, path), batch_df),
    )
    merged_df = prices.stream_prices(spark, landing, path)
    assert_same_table(
        merged_df.toArrow(),
        run_sql(get_sql_definition("stream_price_merge"), smallest_data_dir),
    )


def test_latest_indicators(spark, landing, smallest_data_dir, tmp_path):
    write_landing_files(landing, *shuffled_parts(PRICES, smallest_data_dir, 2))
    state_dir = str(tmp_path / "state")
    partial_state = prices.LatestIndicators(spark, state_dir)
    partial_state.symbols.revise = lambda df: None
    stop_before_checkpoint(spark, landing, PRICES, partial_state.apply)
    indicators_df = prices.stream_indicators(spark, landing, state_dir, compact=True)
    assert_same_table(
        indicators_df.toArrow(),
        run_sql(get_sql_definition("stream_latest_indicators"), smallest_data_dir),
    )


def test_retracted_close_updates_indicators_and_rewrites_only_affected_month(
    spark, tmp_path
):
    state = prices.LatestIndicators(spark, str(tmp_path))
    columns = "symbol date close_price load_timestamp"
    first_load = [
        ("A", january_timestamp(1), 1.0, january_timestamp(50)),
        ("A", january_timestamp(40), 14.0, january_timestamp(50)),
        ("B", january_timestamp(1), 1.0, january_timestamp(50)),
    ]
    state.apply(raw(spark, PRICES, columns, *first_load))
    assert sorted_rows(state.read(), "symbol", "ema12") == [
        ("A", pytest.approx(3)),
        ("B", pytest.approx(1)),
    ]
    state.apply(
        raw(
            spark,
            PRICES,
            columns,
            ("A", january_timestamp(1), None, january_timestamp(51)),
            ("B", january_timestamp(1), np.nan, january_timestamp(51)),
        )
    )
    assert sorted_rows(state.read(), "symbol", "bar_count", "ema12") == [
        ("A", 1, pytest.approx(14))
    ]
    assert sorted_rows(read_latest_version(state.months), "symbol", "month") == [
        ("A", 202401),
        ("B", 202401),
    ]


def test_company_history(spark, landing, smallest_data_dir, tmp_path):
    profiles = pq.read_table(COMPANY.path(smallest_data_dir))
    path = str(tmp_path / "history")
    load_timestamps = pc.unique(profiles["load_timestamp"]).sort()
    assert fundamentals.stream_company_history(spark, landing, path, RUN_TIME).isEmpty()
    for batch_timestamps in (
        load_timestamps[:1],
        load_timestamps[1:8],
        load_timestamps[1:8],
        load_timestamps[8:],
    ):
        write_landing_files(
            landing,
            profiles.filter(pc.is_in(profiles["load_timestamp"], batch_timestamps)),
        )
        history_df = fundamentals.stream_company_history(spark, landing, path, RUN_TIME)
    assert_same_table(
        history_df.toArrow(),
        run_sql(get_sql_definition("company_versions"), smallest_data_dir),
    )


ALL_SYMBOLS = [f"S{i}" for i in range(1500)]


def test_bar_batch_rewrites_only_affected_symbols(spark, tmp_path):
    state = prices.LatestIndicators(spark, str(tmp_path))
    columns = "symbol date close_price load_timestamp"
    state.apply(
        raw(
            spark,
            PRICES,
            columns,
            *(
                (s, january_timestamp(day), 1.0, january_timestamp(50))
                for s in ALL_SYMBOLS
                for day in (1, 40)
            ),
        )
    )
    state.apply(
        raw(
            spark,
            PRICES,
            columns,
            *(
                (s, january_timestamp(40, 9), 14.0, january_timestamp(51))
                for s in ALL_SYMBOLS[:20]
            ),
        )
    )
    assert [
        read_latest_version(table).count()
        for table in (state.bars, state.months, state.symbols)
    ] == [20, 20, 20]
    assert sorted_rows(state.read().groupBy("bar_count", "last_close").count()) == [
        (2, 1, 1480),
        (3, 14, 20),
    ]


def test_profile_load_writes_only_changed_versions(spark, tmp_path):
    history = fundamentals.CompanyHistory(spark, str(tmp_path), RUN_TIME)
    columns = "symbol ceo load_timestamp"
    history.apply(
        raw(
            spark,
            COMPANY,
            columns,
            *(
                (s, f"ceo {day}", january_timestamp(day))
                for s in ALL_SYMBOLS
                for day in (1, 2)
            ),
        )
    )
    updates_df = raw(
        spark,
        COMPANY,
        columns,
        *(
            (s, "new" if n < 20 else "ceo 2", january_timestamp(3))
            for n, s in enumerate(ALL_SYMBOLS)
        ),
    )
    for expected_rows_written in (40, 0):
        history.apply(updates_df)
        assert read_latest_version(history.versions).count() == expected_rows_written
    assert sorted_rows(
        history.versions.read().selectExpr("count(*)", "count(valid_to)")
    ) == [(3020, 1520)]

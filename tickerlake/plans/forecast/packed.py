"""Distributed training and scoring over one packed row per symbol.

The number of trading days limits each packed row to under a megabyte. Tasks access the 50-row windows as NumPy
views of that row, so overlapping windows are never shuffled or stored. Training sums fixed-size arrays across
tasks; scoring sends the fixed-size model to each task.
"""

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from tickerlake.functions.sql import alias_expressions
from tickerlake.operators.aggregate import summarise
from tickerlake.plans.forecast.datasets import (
    BOUND_COLUMNS,
    WINDOW,
    min_max_scale,
    unscale_close_expr,
    with_feature_bounds,
    with_split,
)
from tickerlake.plans.research.features import MODEL_FEATURES

# Partial sums are split into chunks of this many values to spread the aggregation across tasks.
CHUNK_VALUES = 1024


class SymbolSeries(NamedTuple):
    """Task-local view of one symbol's scaled feature rows, in chronological order."""

    rows: np.ndarray
    train_count: int
    validation_count: int

    def windows(self) -> np.ndarray:
        """Return all 50-row sliding windows. The last is unlabelled and is the input for the next session."""
        return sliding_window_view(self.rows, WINDOW, axis=0).transpose(0, 2, 1)

    def samples(self, split: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the inputs (n x 50 x 8) and labels for the ``train``, ``validation`` or ``test`` split."""
        fit_count = self.train_count + self.validation_count
        split_slice = {
            "train": slice(self.train_count),
            "validation": slice(self.train_count, fit_count),
            "test": slice(fit_count, None),
        }[split]
        return self.windows()[:-1][split_slice], self.rows[WINDOW:, 0][split_slice]


# Takes a series and windows sliced from it, and predicts the next scaled close for each window.
Forecaster = Callable[[SymbolSeries, np.ndarray], np.ndarray]


def pack(df: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Scale complete feature rows and pack them into one row per symbol. Bounds are computed from ``df`` if omitted."""
    split_df = with_split(df)
    scaled_df = min_max_scale(
        with_feature_bounds(split_df)
        if bounds is None
        else split_df.join(bounds, "symbol")
    )
    step_expr = f"struct(date, array({', '.join(MODEL_FEATURES)}) AS features)"
    held_out_expr = "struct(date, actual_close, previous_close)"
    return summarise(
        scaled_df.filter("sample_count >= 0"),
        ["symbol"],
        {
            "features": f"flatten(sort_array(collect_list({step_expr})).features)",
            "train_count": "count_if(split = 'train')",
            "validation_count": "count_if(split = 'validation')",
            "held_out": f"sort_array(collect_list({held_out_expr}) FILTER (WHERE split = 'test'))",
            "as_of_date": "max(date)",
            "last_close": "max_by(actual_close, date)",
            **{column: f"max({column})" for column in BOUND_COLUMNS},
        },
    )


def sum_over_partitions(
    packed_df: DataFrame, partial_sum: Callable[[Iterator[SymbolSeries]], np.ndarray]
) -> np.ndarray:
    """Apply ``partial_sum`` to each partition's series and sum the results. It must return a fixed-shape array."""

    def compute_chunked_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values = partial_sum(
            series for batch in batches for series in _unpack_series(batch)
        ).ravel()
        offsets = np.append(np.arange(0, len(values), CHUNK_VALUES), len(values))
        chunks = pa.ListArray.from_arrays(offsets, values.astype(np.float64))
        yield pa.record_batch({"start": offsets[:-1], "chunk": chunks})

    chunks = packed_df.selectExpr(*_SERIES_COLUMNS).mapInArrow(
        compute_chunked_sum, "start bigint, chunk array<double>"
    )
    # Coalesce to pre-aggregate several partitions before the shuffle. Python still processes one partition at a time.
    chunks = chunks.coalesce(packed_df.sparkSession.sparkContext.defaultParallelism)
    sums = chunks.groupBy("start").agg(
        vector_to_array(Summarizer.sum(array_to_vector("chunk"))).alias("chunk")
    )
    values = (
        sums.toArrow().sort_by("start")["chunk"].combine_chunks().flatten().to_numpy()
    )
    zero_value = partial_sum(iter(()))
    return values.reshape(zero_value.shape) if len(values) else zero_value


def predict_held_out(
    packed_df: DataFrame, forecasters: Mapping[str, Forecaster]
) -> DataFrame:
    """Return one row per test sample with its closes, the symbol's ``fit_count`` and each forecaster's predicted price."""
    predictions = _predict(
        packed_df, forecasters, lambda series: series.samples("test")[0]
    )
    samples = predictions.selectExpr(
        "symbol",
        "train_count + validation_count AS fit_count",
        *BOUND_COLUMNS,
        f"inline(arrays_zip(held_out, {', '.join(forecasters)}))",
    )
    price_exprs = alias_expressions(
        {name: unscale_close_expr(name) for name in forecasters}
    )
    return samples.selectExpr("symbol", "fit_count", "held_out.*", *price_exprs)


def predict_next(packed_df: DataFrame, forecaster: Forecaster) -> DataFrame:
    """Forecast each symbol's close for the session after its latest row."""
    predictions = _predict(
        packed_df.drop("held_out"),
        {"next": forecaster},
        lambda series: series.windows()[-1:],
    )
    return predictions.selectExpr(
        "symbol",
        "as_of_date",
        "last_close",
        f"{unscale_close_expr('next[0]')} AS predicted_close",
    )


_SERIES_COLUMNS = ("features", "train_count", "validation_count")


def _unpack_series(batch: pa.RecordBatch) -> Iterator[SymbolSeries]:
    for features, train_count, validation_count in zip(
        *(batch[name] for name in _SERIES_COLUMNS), strict=True
    ):
        rows = features.values.to_numpy().reshape(-1, len(MODEL_FEATURES))
        yield SymbolSeries(rows, train_count.as_py(), validation_count.as_py())


def _predict(
    packed_df: DataFrame,
    forecasters: Mapping[str, Forecaster],
    select_windows: Callable[[SymbolSeries], np.ndarray],
) -> DataFrame:
    """Replace ``features`` with one array of scaled predictions per forecaster."""

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result = batch.drop_columns(["features"])
            for name, forecaster in forecasters.items():
                predictions = [
                    forecaster(series, select_windows(series))
                    for series in _unpack_series(batch)
                ]
                result = result.append_column(
                    name, pa.array(predictions, pa.list_(pa.float64()))
                )
            yield result

    placeholder_exprs = alias_expressions(
        dict.fromkeys(forecasters, "CAST(NULL AS ARRAY<DOUBLE>)")
    )
    return packed_df.mapInArrow(
        predict_batches,
        packed_df.selectExpr("* EXCEPT (features)", *placeholder_exprs).schema,
    )

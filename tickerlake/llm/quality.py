"""Document quality scoring with a factorisation machine; see Rendle, "Factorization Machines" (2010).

Each feature (hashed words, structural text statistics and numeric metadata) has a linear weight and a latent vector.
A pairwise interaction is the dot product of two latent vectors, and the sum over all pairs takes linear time:

    sum over i < j of <v_i, v_j> x_i x_j  =  (|sum of v_i x_i|^2 - sum of |v_i x_i|^2) / 2
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.sql import quoted
from tickerlake.llm import arrays
from tickerlake.llm.corpus import shared
from tickerlake.llm.scratch import Scratch
from tickerlake.llm.text_features import (
    STRUCTURAL_FEATURES,
    WORD_ENTRY,
    WORD_SLOTS,
    text_features,
)
from tickerlake.llm.training import labelled_sample, read_model, sigmoid, write_model
from tickerlake.llm.words import text_udf

# Clip standardised features to this many standard deviations so that a single outlier cannot dominate a score.
MAX_DEVIATIONS = 6

_MODEL_KIND = "quality model"


@dataclass(frozen=True)
class Settings:
    """Training settings. The labelled sample is capped at ``max_rows`` documents and ``max_bytes`` of features."""

    max_rows: int = 20_000
    max_bytes: int = 48 << 20
    rank: int = 8
    steps: int = 1000
    batch_size: int = 48
    learning_rate: float = 0.05
    word_penalty: float = 0.02
    seed: int = 0


class SparseFeatures(NamedTuple):
    """A sparse feature matrix in CSR layout. Feature indices are unique within each row."""

    slots: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Machine:
    """A factorisation machine model.

    Each row of ``parameters`` holds one feature's weight and latent vector: words, then dense features, then the bias.
    """

    metadata: tuple[str, ...]
    means: np.ndarray
    deviations: np.ndarray
    parameters: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Machine":
        """Load a model written by :meth:`save`."""
        fields = read_model(spark, path, _MODEL_KIND)
        return cls(
            tuple(fields["metadata"].tolist()),
            fields["means"],
            fields["deviations"],
            fields["parameters"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so that later crawls can be scored on the same scale."""
        write_model(spark, path, _MODEL_KIND, **vars(self))

    def features(
        self, words: np.ndarray, offsets: np.ndarray, dense: np.ndarray
    ) -> SparseFeatures:
        scaled = np.clip(
            (dense - self.means) / self.deviations, -MAX_DEVIATIONS, MAX_DEVIATIONS
        )
        scaled = np.column_stack([scaled, np.ones(len(dense))])
        n_rows, n_cols = scaled.shape
        row_ends = np.repeat(offsets[1:], n_cols)
        indices = np.insert(
            words["slot"].astype(np.int64),
            row_ends,
            np.tile(WORD_SLOTS + np.arange(n_cols), n_rows),
        )
        return SparseFeatures(
            indices,
            np.insert(words["value"], row_ends, scaled.ravel()),
            offsets + n_cols * np.arange(n_rows + 1),
        )

    def forward(
        self, features: SparseFeatures
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the log odds per row, each feature's parameters scaled by its value, and the row sums of those terms."""
        terms = self.parameters.take(features.slots, axis=0) * features.values[:, None]
        sums = arrays.row_sums(terms, features.offsets)
        sum_of_squares = arrays.row_sums(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), features.offsets
        )
        return (
            sums[:, 0] + (np.square(sums[:, 1:]).sum(axis=1) - sum_of_squares) / 2,
            terms,
            sums,
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    metadata: Sequence[str] = (),
    settings: Settings = Settings(),
) -> Machine:
    """Train a classifier for the 0/1 column ``label_col`` on a bounded sample of texts and numeric ``metadata`` columns.

    Unlabelled rows are ignored. If there are no labelled rows, the model scores every document 0.5.
    """
    columns = ["doc_id", "text", *map(quoted, metadata)]
    sample_df = labelled_sample(
        docs.select(*columns), labels, [label_col], settings.max_rows
    )
    packed = text_udf(_extract_packed_features, "words binary, dense binary")(
        "doc.text", *_metadata_as_doubles(metadata, "doc.")
    )
    with Scratch(docs.sparkSession) as scratch:
        inputs_df = sample_df.select(
            "draw", F.expr("labels[0] AS label"), packed.alias("inputs")
        )
        features_df = scratch.keep(
            inputs_df.selectExpr(
                "draw", "label", "inputs.*", "length(inputs.words) AS size"
            )
        )
        sizes = features_df.select("draw", "size").toArrow().sort_by("draw")
        over_budget = sizes["draw"].to_numpy()[
            np.cumsum(sizes["size"].to_numpy()) > settings.max_bytes
        ]
        examples = (
            features_df.filter(F.col("draw") < int(over_budget[0]))
            if len(over_budget)
            else features_df
        ).toArrow()
    return _train(examples, tuple(metadata), settings)


def score_quality(docs: DataFrame, machine: Machine) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, replacing any existing column of that name.

    Each row is scored independently on its full text. Null text is treated as empty, and null metadata is
    encoded with a missing-value indicator.
    """
    score_udf = text_udf(partial(_score, shared(docs.sparkSession, machine)), "double")
    return docs.withColumn(
        "score", score_udf("text", *_metadata_as_doubles(machine.metadata))
    )


def _metadata_as_doubles(metadata: Sequence[str], prefix: str = "") -> list[Column]:
    return [F.col(prefix + quoted(name)).cast("double") for name in metadata]


def _extract_features(
    texts: pa.Array, *metadata: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words, offsets, structural_features = text_features(texts)
    dense = [structural_features]
    for column in metadata:
        values = column.to_numpy(zero_copy_only=False)
        dense += [
            np.arcsinh(np.where(np.isfinite(values), values, 0)),
            ~np.isfinite(values),
        ]
    return words, offsets, np.column_stack(dense)


def _extract_packed_features(texts: pa.Array, *metadata: pa.Array) -> pa.Array:
    words, offsets, dense = _extract_features(texts, *metadata)
    packed = [
        arrays.to_binary(words, offsets),
        arrays.to_binary(dense, np.arange(len(dense) + 1)),
    ]
    return pa.StructArray.from_arrays(packed, ["words", "dense"])


def _score(trained: Broadcast, texts: pa.Array, *metadata: pa.Array) -> pa.Array:
    machine = trained.value
    log_odds, _, _ = machine.forward(
        machine.features(*_extract_features(texts, *metadata))
    )
    return pa.array(sigmoid(log_odds.astype(np.float64)))


def _train(
    examples: pa.Table, metadata: tuple[str, ...], settings: Settings
) -> Machine:
    """Minimise the log loss with mini-batch AdaGrad."""
    n_dense = len(STRUCTURAL_FEATURES) + 2 * len(metadata)
    parameters = np.zeros((WORD_SLOTS + n_dense + 1, settings.rank + 1), np.float32)
    if not len(examples):
        return Machine(metadata, np.zeros(n_dense), np.ones(n_dense), parameters)

    words, offsets = arrays.from_binary(examples["words"], WORD_ENTRY)
    dense = arrays.from_binary(examples["dense"], np.float64)[0].reshape(-1, n_dense)
    targets = examples["label"].to_numpy()
    lengths = np.diff(offsets)
    order = np.argsort(examples["draw"].to_numpy())
    rng = np.random.default_rng(settings.seed)
    parameters[WORD_SLOTS:, 1:] = rng.normal(0, 0.05, (n_dense + 1, settings.rank))
    machine = Machine(
        metadata,
        dense[order].mean(axis=0),
        np.maximum(dense[order].std(axis=0), 0.01),
        parameters,
    )

    squared_grad_sums = np.full_like(parameters, 1e-3)
    for _ in range(settings.steps):
        batch_rows = rng.choice(order, settings.batch_size)
        batch_words = words[arrays.ranges(offsets[batch_rows], lengths[batch_rows])]
        batch = machine.features(
            batch_words,
            arrays.lengths_to_offsets(lengths[batch_rows]),
            dense[batch_rows],
        )
        indices, gradient = loss_gradient(machine, batch, targets[batch_rows])
        gradient += (
            settings.word_penalty
            * (indices < WORD_SLOTS)[:, None]
            * parameters[indices]
        )
        squared_grad_sums[indices] += np.square(gradient)
        parameters[indices] -= (
            settings.learning_rate * gradient / np.sqrt(squared_grad_sums[indices])
        )
    return machine


def loss_gradient(
    machine: Machine, batch: SparseFeatures, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch's unique feature indices and the mean log loss gradient with respect to their parameters."""
    log_odds, terms, sums = machine.forward(batch)
    row_indices = arrays.offsets_to_row_indices(batch.offsets)
    grads = sums[row_indices] - terms
    grads[:, 0] = 1
    grads *= (
        (sigmoid(log_odds) - targets)[row_indices] * batch.values / len(targets)
    ).astype(grads.dtype)[:, None]
    indices, inverse = np.unique(batch.slots, return_inverse=True)
    return indices, np.column_stack(
        [np.bincount(inverse, column) for column in grads.T]
    ).astype(grads.dtype)

"""Toxicity scoring with a classifier chain; see Read et al., "Classifier chains for multi-label classification".

Each classifier is a logistic regression on the rates of predictive terms and the probabilities from earlier
classifiers. Training uses out-of-fold probabilities, predicted by models that never saw the row, so a classifier
does not overestimate its predecessors' accuracy on unseen text. Terms are hashed words and word prefixes, which
help the model generalise to rare inflections and compounds.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.sql import quoted, explode_records
from tickerlake.llm import arrays
from tickerlake.llm.arrays import Groups, HashSet
from tickerlake.llm.corpus import with_struct_fields
from tickerlake.llm.logistic import SparseRows, fit_logistic
from tickerlake.llm.scratch import Scratch
from tickerlake.llm.training import labelled_sample, read_model, sigmoid, write_model
from tickerlake.llm.words import (
    NON_ALPHANUMERIC,
    SHINGLE_WORDS,
    Words,
    slice_by_bytes,
    shingles,
    text_udf,
)
from tickerlake.operators.aggregate import summarise
from tickerlake.operators.dedupe import first_per_key

# English keywords for three categories of abuse. Only used to categorise texts already labelled toxic.
CATEGORY_KEYWORDS = {
    "insult": ("dumb", "fool", "idiot", "imbecile", "jerk", "loser", "moron", "stupid"),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "scum",
        "subhuman",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("beat", "burn", "die", "hurt", "kill", "murder", "shoot", "stab"),
}

STEM_BYTES = (4, 6)

# Term rates are per this many words; shorter texts are treated as having this length. Texts are scored in passages
# of up to twice as many words, so that abuse is not diluted in a long, otherwise harmless document.
RATE_WORDS = 100

# Minimum G-test statistic for a term to be significantly more common in toxic texts (p < 0.001).
MIN_EVIDENCE = 10.83

# Minimum ratio of a term's frequency in toxic texts to that in non-toxic texts. In a large sample, even neutral
# words from a language or topic with slightly more abuse than others pass the G-test.
MIN_LIFT = 3

_MODEL_KIND = "toxicity chain"


@dataclass(frozen=True)
class Settings:
    """Training settings. ``max_rows`` (sample size) and ``max_terms`` (per model) bound what the driver collects."""

    max_rows: int = 50_000
    max_terms: int = 512
    folds: int = 3
    penalty: float = 0.1


@dataclass(frozen=True)
class Chain:
    """A trained classifier chain. ``links[k]`` has a weight per term, one per earlier classifier, and an intercept."""

    categories: tuple[str, ...]
    terms: HashSet
    links: tuple[np.ndarray, ...]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Chain":
        """Load a chain written by :meth:`save`."""
        model_arrays = read_model(spark, path, _MODEL_KIND)
        categories = tuple(model_arrays["categories"].tolist())
        return cls(
            categories,
            HashSet(model_arrays["terms"]),
            tuple(model_arrays[f"link_{k}"] for k in range(len(categories))),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the chain to a new directory, so that later crawls can be scored with the same model."""
        link_weights = {f"link_{k}": weights for k, weights in enumerate(self.links)}
        write_model(
            spark,
            path,
            _MODEL_KIND,
            categories=self.categories,
            terms=self.terms.keys,
            **link_weights,
        )

    def probabilities(self, features: SparseRows) -> Iterator[np.ndarray]:
        for weights in self.links:
            probability = sigmoid(features.scores(weights))
            yield probability
            features = features.with_column(probability)


def fit_chain(
    docs: DataFrame,
    labels_df: DataFrame,
    categories: Sequence[str] = ("toxic",),
    cues: Mapping[str, Sequence[str]] | None = None,
    settings: Settings = Settings(),
) -> Chain:
    """Train one classifier per binary ``labels_df`` column in ``categories``, in order, on a bounded sample.

    If the labels only indicate whether a text is toxic, ``cues`` prepends keyword-based subcategories to the chain:
    a text belongs to one if its last label is 1 and it contains one of that category's keywords. Near-duplicates
    are removed from the sample to prevent leakage between folds. If there are no labelled rows, or no toxic ones,
    the chain rejects nothing.
    """
    keyword_labels = [
        _contains_any_word(keywords) * F.element_at("labels", -1)
        for keywords in (cues or {}).values()
    ]
    sample_df = labelled_sample(
        docs.select("doc_id", "text"), labels_df, list(categories), settings.max_rows
    ).select(
        "doc.text",
        "draw",
        F.concat(F.array(*keyword_labels), "labels").alias("labels"),
        F.pmod("draw", F.lit(settings.folds)).alias("fold"),
        text_udf(_min_shingle_hash, "bigint")("doc.text").alias("family"),
    )
    with Scratch(docs.sparkSession) as scratch:
        sample_df = scratch.keep(first_per_key(sample_df, ["family", "labels"], "draw"))
        selected_terms = _select_predictive_terms(sample_df, settings).toArrow()
        term_hashes, term_indices = np.unique(
            selected_terms["term"].to_numpy().view(np.uint64), return_inverse=True
        )
        terms = HashSet(term_hashes)
        features_df = sample_df.withColumn(
            "rates", text_udf(partial(_packed_term_rates, terms), "binary")("text")
        )
        examples = features_df.groupBy("fold", "labels", "rates").count().toArrow()

    feature_masks = np.zeros((settings.folds + 1, len(term_hashes)), bool)
    feature_masks[selected_terms["left_out"].to_numpy(), term_indices] = True
    all_categories = (*(cues or ()), *categories)
    return Chain(
        all_categories,
        terms,
        tuple(
            _fit_chain_classifiers(
                examples, len(all_categories), feature_masks, settings.penalty
            )
        ),
    )


def score_toxicity(docs: DataFrame, chain: Chain, threshold: float = 0.5) -> DataFrame:
    """Add ``p_<category>``, the maximum probability over a text's passages, and a ``rejected`` flag.

    A row is rejected if the last category's probability exceeds ``threshold``. Rows are scored independently,
    regardless of id, and existing columns with the same names are replaced. A null or empty text gets the same
    score as a text with no predictive terms.
    """
    columns = [f"p_{name}" for name in chain.categories]
    score_udf = text_udf(
        partial(_score, chain, columns),
        ", ".join(f"{quoted(name)} double" for name in columns),
    )
    return with_struct_fields(docs, score_udf("text")).withColumn(
        "rejected", F.col(quoted(columns[-1])) > threshold
    )


def drop_toxic(docs: DataFrame, chain: Chain, threshold: float = 0.5) -> DataFrame:
    """Filter out the rows that the chain rejects and return the rest unchanged."""
    scored_df = score_toxicity(
        docs.selectExpr("text", "struct(*) AS doc"), chain, threshold
    )
    return scored_df.filter("NOT rejected").select("doc.*")


def _fit_chain_classifiers(
    examples: pa.Table, n_classifiers: int, feature_masks: np.ndarray, penalty: float
) -> Iterator[np.ndarray]:
    """Fit the classifiers in chain order and yield their weights.

    Row ``f`` of ``feature_masks`` marks the terms selected with fold ``f`` held out; the last row uses all folds.
    """
    features = SparseRows.unpack(examples["rates"], feature_masks.shape[1])
    labels = (
        examples["labels"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_classifiers)
    )
    folds = examples["fold"].to_numpy()
    sample_weights = examples["count"].to_numpy()
    for targets in labels.T:
        out_of_fold = np.empty(len(targets))
        for fold, feature_mask in enumerate(feature_masks):
            weights = fit_logistic(
                features.only(feature_mask),
                targets,
                sample_weights * (folds != fold),
                penalty,
            )
            out_of_fold[folds == fold] = sigmoid(features.scores(weights))[
                folds == fold
            ]
        yield weights
        features = features.with_column(out_of_fold)
        feature_masks = np.pad(feature_masks, ((0, 0), (0, 1)), constant_values=True)


def _select_predictive_terms(sample_df: DataFrame, settings: Settings) -> DataFrame:
    """Select the terms most associated with toxic texts by G-test, once per held-out fold and once on all folds."""
    labelled_df = sample_df.selectExpr(
        "text", "fold", "bigint(array_max(labels)) AS toxic"
    )
    class_counts = labelled_df.groupBy("fold", "toxic").count().collect()
    held_out_folds = range(settings.folds + 1)
    term_counts_df = summarise(
        labelled_df.mapInArrow(
            _count_terms, "term bigint, fold bigint, toxic bigint, texts bigint"
        ),
        ["term"],
        {
            f"n_{fold}_{toxic}": f"sum(if(fold != {fold} AND toxic = {toxic}, texts, 0))"
            for fold in held_out_folds
            for toxic in (0, 1)
        },
    )

    def class_total_expr(held_out_fold: int, toxic: int) -> str:
        return f"{sum(row['count'] for row in class_counts if row.fold != held_out_fold and row.toxic == toxic)}L"

    def sum_xlogx_expr(*cells: str) -> str:
        return " + ".join(f"({cell}) * ln(greatest({cell}, 1))" for cell in cells)

    contingency_tables = explode_records(
        {
            "left_out": str(fold),
            "bad": f"n_{fold}_1",
            "good": f"n_{fold}_0",
            "all_bad": class_total_expr(fold, 1),
            "all_good": class_total_expr(fold, 0),
        }
        for fold in held_out_folds
    )
    cells_expr = sum_xlogx_expr(
        "bad", "good", "all_bad - bad", "all_good - good", "all_bad + all_good"
    )
    margins_expr = sum_xlogx_expr(
        "all_bad", "all_good", "bad + good", "all_bad + all_good - bad - good"
    )
    return (
        term_counts_df.selectExpr("term", contingency_tables)
        .filter(f"bad > 1 AND bad * all_good > {MIN_LIFT} * good * all_bad")
        .selectExpr(
            "left_out", "term", f"2 * ({cells_expr} - ({margins_expr})) AS evidence"
        )
        .filter(f"evidence >= {MIN_EVIDENCE}")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY left_out ORDER BY evidence DESC, term) AS rank",
        )
        .filter(f"rank <= {settings.max_terms}")
    )


def _contains_any_word(words: Sequence[str]) -> F.Column:
    return F.coalesce(
        F.col("doc.text")
        .rlike(rf"(?i)\b({'|'.join(map(re.escape, words))})\b")
        .cast("int"),
        F.lit(0),
    )


def _min_shingle_hash(texts: pa.Array) -> pa.Array:
    """Return one MinHash value per text, which near-duplicates are likely to share. Texts without words get 0."""
    hashes, offsets = shingles(texts, SHINGLE_WORDS)
    min_hashes = np.zeros(len(texts), np.int64)
    has_shingles = np.diff(offsets) > 0
    min_hashes[has_shingles] = np.minimum.reduceat(
        hashes.view(np.int64), offsets[:-1][has_shingles]
    )
    return pa.array(min_hashes)


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of term hashes per word, and each text's offset into those rows."""
    words = Words.of(texts, NON_ALPHANUMERIC, lower=True)
    prefix_hashes = [
        arrays.mix64(words.hashes(size) + np.uint64(size)) for size in STEM_BYTES
    ]
    return np.column_stack([words.hashes(), *prefix_hashes]), words.offsets


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        folds = batch["fold"].to_numpy()
        labels = batch["toxic"].to_numpy()
        for fold, toxic in np.unique([folds, labels], axis=1).T:
            texts = batch["text"].filter((folds == fold) & (labels == toxic))
            for chunk in slice_by_bytes(texts):
                terms, offsets = _hash_terms(texts[chunk])
                groups = Groups.of(terms.ravel())
                text_indices = arrays.offsets_to_row_indices(offsets * terms.shape[1])[
                    groups.order
                ]
                doc_counts = arrays.row_sums(
                    arrays.run_start_mask(
                        text_indices, arrays.offsets_to_row_indices(groups.offsets)
                    ),
                    groups.offsets,
                )
                group_cols = {
                    "fold": np.full_like(doc_counts, fold),
                    "toxic": np.full_like(doc_counts, toxic),
                }
                yield pa.record_batch(
                    {
                        "term": groups.keys.view(np.int64),
                        **group_cols,
                        "texts": doc_counts,
                    }
                )


def _term_rates(known: HashSet, terms: np.ndarray, offsets: np.ndarray) -> SparseRows:
    """Return each known term's frequency per ``RATE_WORDS`` words, for each segment delimited by ``offsets``."""
    positions, columns = known.find(terms.ravel())
    n_columns = max(len(known.keys), 1)
    segment_indices = np.searchsorted(offsets, positions // terms.shape[1], "right") - 1
    flat_indices, counts = np.unique(
        segment_indices * n_columns + columns, return_counts=True
    )
    rows, columns = np.divmod(flat_indices, n_columns)
    rates = counts * RATE_WORDS / np.maximum(np.diff(offsets), RATE_WORDS)[rows]
    return SparseRows(rows, columns, rates, len(offsets) - 1, len(known.keys))


def _packed_term_rates(known: HashSet, texts: pa.Array) -> pa.Array:
    return _term_rates(known, *_hash_terms(texts)).pack()


def _score(chain: Chain, columns: list[str], texts: pa.Array) -> pa.Array:
    terms, offsets = _hash_terms(texts)
    word_counts = np.diff(offsets)
    passage_counts = word_counts // (2 * RATE_WORDS) + 1
    passage_offsets = arrays.lengths_to_offsets(passage_counts)
    text_indices = arrays.offsets_to_row_indices(passage_offsets)
    starts = (
        offsets[text_indices]
        + arrays.ranges(0, passage_counts)
        * word_counts[text_indices]
        // passage_counts[text_indices]
    )
    rates = _term_rates(chain.terms, terms, np.append(starts, offsets[-1]))
    max_probabilities = [
        np.maximum.reduceat(probability, passage_offsets[:-1])
        for probability in chain.probabilities(rates)
    ]
    return pa.StructArray.from_arrays(max_probabilities, columns)

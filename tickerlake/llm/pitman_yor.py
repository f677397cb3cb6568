"""Document scoring with a hierarchical Pitman-Yor language model; see Teh (2006).

In Chinese restaurant process terms, every token is the context of one restaurant, whose customers are the tokens
that follow it. Each table adds one customer to the parent restaurant shared by all contexts, which draws its dishes
(target tokens) uniformly from the known tokens plus one unknown token. Gibbs sweeps resample the seating at both
levels, and a token's probability is the mean of its predictive probabilities over the retained samples.

The model is never collected on one node. Each bigram (context and target) is partitioned by its own hash, so even
the most frequent word's restaurant is distributed over all tasks. Per-word totals are stored in the word's bucket.
A bigram seen once always has one table, so only repeated bigrams are resampled. They report only their *joined*
count: the number of customers seated at an existing table, that is, customers minus tables.
"""

from dataclasses import dataclass, replace
from functools import reduce
from math import log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm import arrays, parcels
from tickerlake.llm.arrays import GOLDEN_RATIO_64, Groups
from tickerlake.llm.corpus import deduplicate_by_id, estimate_partition_count
from tickerlake.llm.parcels import BLOCK_BYTES, Inbox, apply_per_receiver, schema
from tickerlake.llm.scratch import Scratch, stored
from tickerlake.llm.seating import Restaurant
from tickerlake.llm.vocabulary import (
    PSEUDO_COUNT,
    Block,
    EncodedCorpus,
    WordIdLayout,
    number_words,
)

_SCORES_SCHEMA = "doc_id long, learnt boolean, n_tokens long, n_known long, log_counts double, score double"


@dataclass(frozen=True)
class Settings:
    """Model and sampler settings. The chain discards the first ``burn_in`` sweeps and retains the next ``samples``."""

    contexts: Restaurant = Restaurant(discount=0.85, strength=10.0)
    parent: Restaurant = Restaurant(discount=0.6, strength=10.0)
    burn_in: int = 4
    samples: int = 3
    seed: int = 0


def score_documents(
    docs: DataFrame,
    learn_from: Column,
    settings: Settings = Settings(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the documents where ``learn_from`` is true, and score all documents.

    Tokens are the lower-cased words plus an end token, so a null or empty text has one token. The result has
    ``doc_id``, ``learnt``, ``n_tokens``, ``n_known``, ``train_tokens``, the log10 probabilities ``score`` and
    ``base_score`` (a smoothed unigram baseline), and ``perplexity``. Out-of-vocabulary words map to a single unknown
    token, which has probability 1 if there is no training data. Rows are deduplicated with
    :func:`deduplicate_by_id`, other columns are ignored, and empty input returns no rows.
    """
    docs = deduplicate_by_id(
        docs.select(
            "doc_id", "text", F.coalesce(learn_from, F.lit(False)).alias("learnt")
        )
    )
    n_buckets = estimate_partition_count(docs, block_bytes)
    with Scratch(docs.sparkSession) as scratch:
        corpus = number_words(
            parcels.assign_blocks(docs, n_buckets, "learnt"), n_buckets, scratch
        )
        model, word_samples, discounted = _run_gibbs_sampler(corpus, settings, scratch)
        words = corpus.blocks.select("receiver", "sender", "homes", "places")
        requests = parcels.apply_per_row(_build_word_requests, schema("word"), words)
        factors = apply_per_receiver(
            model.word_factors,
            schema("factors"),
            corpus.vocabulary,
            word_samples,
            requests,
        )
        scores = stored(
            apply_per_receiver(
                model.score, _SCORES_SCHEMA, corpus.blocks, discounted, factors
            )
        )

    log_normaliser = log10(corpus.tokens + PSEUDO_COUNT * (corpus.distinct_tokens + 1))
    return scores.select(
        *["doc_id", "learnt", "n_tokens", "n_known"],
        F.lit(corpus.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * log_normaliser).alias("base_score"),
        "score",
        F.expr("pow(10, -score / n_tokens) AS perplexity"),
    )


def _run_gibbs_sampler(
    corpus: EncodedCorpus, settings: Settings, scratch: Scratch
) -> tuple["_Model", DataFrame, DataFrame]:
    """Run the chain. Return the model with its parent totals, per-word samples, and per-block discounted counts."""
    model = _Model(settings, corpus.numbering, corpus.distinct_tokens)
    retained = []
    bigram_counts = parcels.apply_per_row(
        model.ask_pairs, schema("context", "dish", "count"), corpus.blocks
    )
    with Scratch(corpus.blocks.sparkSession) as chain_scratch:
        bigram_schema = schema("customers", "words", "contexts", "dishes")
        repeated = chain_scratch.keep(
            apply_per_receiver(model.repeated_pairs, bigram_schema, bigram_counts)
        )
        sweep, word_weights = (
            _GibbsSweep(model, 0, _ParentTotals(corpus.tokens, corpus.distinct_tokens)),
            [],
        )
        for iteration in range(settings.burn_in + settings.samples):
            updates = apply_per_receiver(
                sweep.seat_pairs,
                schema("word", "as_context", "as_dish", "tables"),
                repeated,
                *word_weights,
            )
            state_schema = f"{schema('pull', 'appeal', 'joined', 'mass', 'tables')}, customers long, parent_tables long"
            state = chain_scratch.keep(
                apply_per_receiver(
                    sweep.seat_parent, state_schema, corpus.vocabulary, updates
                )
            )
            totals = state.selectExpr(
                "coalesce(sum(customers), 0)", "coalesce(sum(parent_tables), 0)"
            ).first()
            sweep = _GibbsSweep(model, iteration + 1, _ParentTotals(*totals))
            word_weights = [
                state.filter("customers IS NULL").select(
                    "receiver", "sender", "pull", "appeal"
                )
            ]
            if iteration >= settings.burn_in:
                retained.append(
                    (
                        sweep.parent,
                        state.filter("customers IS NOT NULL").withColumn(
                            "sender", F.lit(iteration)
                        ),
                    )
                )

        parent_totals, sample_dfs = zip(*retained, strict=True)
        model, samples = replace(model, parents=parent_totals), reduce(
            DataFrame.union, sample_dfs
        )
        tables = samples.select("receiver", "sender", "tables")
        discounted = scratch.keep(
            apply_per_receiver(
                model.discounted_counts, schema("discounted"), bigram_counts, tables
            )
        )
        return (
            model,
            scratch.keep(samples.select("receiver", "sender", "joined", "mass")),
            discounted,
        )


class _ParentTotals(NamedTuple):
    customers: int
    tables: int


@dataclass(frozen=True)
class _Model:
    """The small global state that every task needs, and the steps that compute scores from the retained samples."""

    settings: Settings
    numbering: WordIdLayout
    known: int
    parents: tuple[_ParentTotals, ...] = ()

    def parent_probability(self, mass: np.ndarray, totals: _ParentTotals) -> np.ndarray:
        parent = self.settings.parent
        return (mass + parent.new_table_weight(totals.tables) / (self.known + 1)) / (
            parent.strength + totals.customers
        )

    def to_words(
        self, sender: int, words: np.ndarray, **columns: np.ndarray
    ) -> pa.Table:
        """Build messages to the buckets of these word ids, with ``word`` as each word's index within its bucket."""
        buckets, indices = self.numbering.homes_and_places(words)
        return parcels.build_messages(sender, buckets, word=indices, **columns)

    def ask_pairs(self, sender: int, row: pa.Table) -> pa.Table:
        block = Block.of(Inbox(row))
        bigrams = _group_bigrams(block)
        counts = bigrams.reduce(np.repeat(block.learnt, np.diff(block.offsets))).astype(
            np.uint32
        )
        buckets = parcels.hash_to_bucket(bigrams.keys, self.numbering.buckets)
        word_ids = self.numbering.numbers(block.homes, block.places)[block.tokens]
        first_rows = bigrams.first_rows
        return parcels.build_messages(
            sender,
            buckets,
            context=word_ids[first_rows - 1],
            dish=word_ids[first_rows],
            count=counts,
        )

    def counted_pairs(self, inbox: Inbox) -> tuple[Groups, np.ndarray]:
        """Return a bucket's bigrams and their counts, grouped by a hash different from the partitioning hash."""
        contexts, targets = (
            inbox.read(column, self.numbering.width) for column in ("context", "dish")
        )
        bigrams = Groups.of(
            arrays.mix64(contexts + GOLDEN_RATIO_64) + targets * GOLDEN_RATIO_64
        )
        return bigrams, bigrams.reduce(inbox.read("count", np.uint32).astype(np.int64))

    def repeated_pairs(self, bucket: int, requests: pa.Table) -> pa.Table:
        inbox = Inbox(requests)
        bigrams, customers = self.counted_pairs(inbox)
        first_rows = bigrams.first_rows[customers > 1]
        repeated = [
            inbox.read(column, self.numbering.width)[first_rows]
            for column in ("context", "dish")
        ]
        words, indices = np.unique(repeated, return_inverse=True)
        contexts, targets = indices.astype(np.int32).reshape(2, -1)
        return parcels.build_state_message(
            bucket,
            customers=customers[customers > 1],
            words=words,
            contexts=contexts,
            dishes=targets,
        )

    def discounted_counts(
        self, bucket: int, requests: pa.Table, samples: pa.Table
    ) -> pa.Table:
        """Return each bigram's count minus the discount times its mean table count."""
        inbox = Inbox(requests)
        bigrams, customers = self.counted_pairs(inbox)
        tables = np.minimum(customers, 1.0)
        tables[customers > 1] = (
            Inbox(samples)
            .read("tables", np.int64)
            .reshape(len(self.parents), -1)
            .mean(axis=0)
        )
        discounted = (customers - self.settings.contexts.discount * tables).astype(
            np.float32
        )
        return parcels.build_messages(
            bucket,
            inbox.senders("count", np.uint32),
            discounted=bigrams.spread(discounted),
        )

    def word_factors(
        self, bucket: int, vocabulary: pa.Table, messages: pa.Table
    ) -> pa.Table:
        """Return each word's total restaurant weight, plus its new-table weight and parent probability per sample."""
        counts = Inbox(vocabulary).read("counts", np.int64)
        inbox = Inbox(messages)
        restaurant = self.settings.contexts
        joined = inbox.read("joined", np.int64).reshape(len(self.parents), -1)
        masses = inbox.read("mass", np.float32).reshape(len(self.parents), -1)
        parent_probs = map(self.parent_probability, masses, self.parents)
        factors = np.column_stack(
            [
                restaurant.strength + counts,
                *restaurant.new_table_weight(counts - joined),
                *parent_probs,
            ]
        )
        requested_factors = factors.astype(np.float32)[inbox.read("word", np.uint32)]
        return parcels.build_messages(
            bucket, inbox.senders("word", np.uint32), factors=requested_factors
        )

    def score(self, _: int, row: pa.Table, responses: pa.Table) -> pa.Table:
        state = Inbox(row)
        inbox = Inbox(responses)
        n_samples = len(self.parents)
        block = Block.of(state)
        contexts = block.contexts
        total, *factors = (
            inbox.read("factors", np.float32)
            .reshape(-1, 2 * n_samples + 1)
            .T.astype(np.float64, "C")
        )
        samples = zip(factors[:n_samples], factors[n_samples:], strict=True)
        backoff = (
            sum(
                weights[contexts] * parent_probs[block.tokens]
                for weights, parent_probs in samples
            )
            / n_samples
        )
        probability = (
            _group_bigrams(block).spread(inbox.read("discounted", np.float32)) + backoff
        ) / total[contexts]
        return pa.table(
            {
                "doc_id": state.read("doc_ids", np.int64),
                "learnt": block.learnt,
                "n_tokens": np.diff(block.offsets),
                "n_known": state.read("n_known", np.int64),
                "log_counts": state.read("log_counts", np.float64),
                "score": arrays.row_sums(
                    np.log10(np.minimum(probability, 1)), block.offsets
                ),
            }
        )


@dataclass(frozen=True)
class _GibbsSweep:
    """One Gibbs sweep. Random draws depend only on the seed, sweep number and bucket, so retries are deterministic."""

    model: _Model
    number: int
    parent: _ParentTotals

    def _random(self, *stream: int) -> np.random.Generator:
        return np.random.default_rng([self.model.settings.seed, self.number, *stream])

    def seat_pairs(
        self, bucket: int, repeated: pa.Table, word_weights: pa.Table | None = None
    ) -> pa.Table:
        """Resample the table counts of a bucket's bigrams, given the word weights from the previous sweep.

        The first sweep initialises the table counts from their typical power-law growth.
        """
        state = Inbox(repeated)
        restaurant = self.model.settings.contexts
        customers = state.read("customers", np.int64)
        words = state.read("words", self.model.numbering.width)
        contexts = state.read("contexts", np.int32)
        targets = state.read("dishes", np.int32)
        if word_weights is None:
            tables = np.rint(customers**restaurant.discount).astype(np.int64)
        else:
            inbox = Inbox(word_weights)
            parent_probs = self.model.parent_probability(
                inbox.read("appeal", np.float32).astype(np.float64), self.parent
            )
            weights = inbox.read("pull", np.float32)[contexts] * parent_probs[targets]
            tables = restaurant.draw_tables(customers, weights, self._random(1, bucket))
        as_context, as_target = (
            np.bincount(indices, customers - tables, len(words))
            for indices in (contexts, targets)
        )
        updates = self.model.to_words(
            bucket, words, as_context=as_context, as_dish=as_target
        )
        return parcels.concat_messages(
            updates, parcels.build_state_message(bucket, tables=tables)
        )

    def seat_parent(
        self, bucket: int, vocabulary: pa.Table, updates: pa.Table
    ) -> pa.Table:
        """Resample the parent table counts of a bucket's words, and draw their weights for the next sweep.

        A word's ``appeal`` is a gamma draw with its mass as the shape, so parent probabilities are a Dirichlet draw.
        """
        settings = self.model.settings
        inbox = Inbox(updates)
        rng = self._random(2, bucket)
        counts = Inbox(vocabulary).read("counts", np.int64)
        words = inbox.read("word", np.uint32)
        joined, joined_as_target = (
            np.bincount(words, inbox.read(column, np.float64), len(counts)).astype(
                np.int64
            )
            for column in ("as_context", "as_dish")
        )
        customers = counts - joined_as_target
        weight = settings.parent.draw_pull(self.parent.tables, self._random(3)) / (
            self.model.known + 1
        )
        tables = settings.parent.draw_tables(
            customers, np.full(len(counts), weight), rng
        )
        mass = (customers - settings.parent.discount * tables).astype(np.float32)

        context_weights = settings.contexts.draw_pull(counts - joined, rng)
        target_weights = rng.gamma(mass)
        senders = inbox.senders("word", np.uint32)
        word_weights = parcels.build_messages(
            bucket,
            senders,
            pull=context_weights.astype("f4")[words],
            appeal=target_weights.astype("f4")[words],
        )
        state = parcels.build_state_message(
            bucket, joined=joined, mass=mass, tables=inbox.read("tables", np.int64)
        )
        state = state.append_column("customers", [[customers.sum()]])
        return parcels.concat_messages(
            word_weights, state.append_column("parent_tables", [[tables.sum()]])
        )


def _group_bigrams(block: Block) -> Groups:
    hashes = arrays.mix64(block.homes.astype(np.uint64) << 32 | block.places)[
        block.tokens
    ]
    return Groups.of(np.roll(hashes, 1) * GOLDEN_RATIO_64 + hashes)


def _build_word_requests(block: int, row: pa.Table) -> pa.Table:
    state = Inbox(row)
    return parcels.build_messages(
        block, state.read("homes", np.int32), word=state.read("places", np.uint32)
    )

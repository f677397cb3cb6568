"""An exact similarity self-join of documents on their word shingles, implemented as a metric-space join.

Pivots alone cannot provide the initial partitioning for text: unrelated documents are all at distance 1 from every
pivot, so the first regions would be as large as the corpus. Prefix filtering is therefore used to partition the
corpus without separating any matching pair. Matching sets share one of their rarest shingles (Chaudhuri et al.,
"A primitive operator for similarity joins", 2006), and documents connected in that way form one initial region.
All matches are then found by :mod:`tickerlake.llm.regions`.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickerlake.llm import arrays, parcels
from tickerlake.llm.arrays import GOLDEN_RATIO_64, Groups, mix64
from tickerlake.llm.corpus import (
    broadcast_if_small,
    deduplicate_by_id,
    estimate_partition_count,
)
from tickerlake.llm.parcels import BLOCK_BYTES, Inbox
from tickerlake.llm.regions import RegionJoin
from tickerlake.llm.scratch import Scratch, stored
from tickerlake.llm.words import SHINGLE_WORDS, shingle_sets
from tickerlake.operators.aggregate import summarise
from tickerlake.operators.components import connected_components
from tickerlake.operators.joins import join_lookup

_PROFILE_SCHEMA = "doc_id long, n_shingles long, digest binary, rarest array<long>, aloof boolean, shingles binary"


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    join: RegionJoin = RegionJoin(),
    count_links: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's minimum id).

    A document's shingle set is its distinct windows of ``shingle_words`` lower-cased words, or its whole word
    sequence if it is shorter. Two documents are linked if their sets' Jaccard similarity is greater than or equal to
    ``join.space.percent`` per cent. A null or blank text has an empty set and no links. Rows are deduplicated with
    :func:`deduplicate_by_id`, other columns are ignored, and empty input returns no rows.

    Identical sets are deduplicated before the join, and the cost of a near-duplicate cluster is linear in its size.
    ``count_links`` adds ``n_links``, each document's exact number of matches. This requires a tiled comparison of
    the cluster members that are over half the radius from its centre against all other members.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    ranker = _ShingleRanker(
        shingle_words, join.space.percent, estimate_partition_count(docs, block_bytes)
    )
    blocks = parcels.assign_blocks(docs, ranker.buckets)
    requests = parcels.apply_per_receiver(
        ranker.ask, parcels.schema("shingle", "holders", "mark"), blocks
    )
    ranks = parcels.apply_per_receiver(ranker.answer, parcels.schema("rank"), requests)

    with Scratch(docs.sparkSession) as scratch:
        profiles = scratch.keep(
            parcels.apply_per_receiver(ranker.profile, _PROFILE_SCHEMA, blocks, ranks)
        )
        candidates = profiles.filter("size(rarest) > 0")
        aggregations = {"doc_id": "min(doc_id)", "copies": "count(*)"}
        unique_sets = scratch.keep(
            summarise(candidates, ["digest", "rarest"], aggregations)
        )
        regions = _assign_initial_regions(unique_sets).join(
            unique_sets.select("doc_id", "copies"), "doc_id"
        )
        members = candidates.select("doc_id", "shingles", "rarest", "aloof").join(
            regions, "doc_id"
        )
        matches = scratch.keep(join.run(members, count_links, scratch))

        roots = connected_components(
            matches.filter("doc_id != root").selectExpr("doc_id AS a", "root AS b")
        )
        link_counts = summarise(matches, ["doc_id"], {"links": "sum(links)"})
        lookup = unique_sets.join(roots.toDF("doc_id", "root"), "doc_id", "left").join(
            link_counts, "doc_id", "left"
        )
        lookup = lookup.selectExpr(
            "digest",
            "coalesce(root, doc_id) AS root",
            "coalesce(links, 0) + copies - 1 AS n",
        )
        columns = ["doc_id", "n_shingles", "coalesce(root, doc_id) AS component_id"]
        if count_links:
            columns.append("coalesce(n, 0) AS n_links")
        return stored(join_lookup(profiles, lookup, ["digest"]).selectExpr(*columns))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the minimum id in each component of :func:`jaccard_components`, with all its columns."""
    docs = deduplicate_by_id(docs)
    duplicates = (
        jaccard_components(docs, **options)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return (
        docs.selectExpr("doc_id", "struct(*) AS doc")
        .join(broadcast_if_small(duplicates), "doc_id", "anti")
        .select("doc.*")
    )


def _assign_initial_regions(unique_sets: DataFrame) -> DataFrame:
    """Assign a ``region`` to each set that shares one of its rarest shingles with another set."""
    postings = unique_sets.selectExpr("doc_id AS a", "explode(rarest) AS rank")
    pairs = join_lookup(
        postings,
        summarise(postings, ["rank"], {"b": "min(a)"}),
        ["rank"],
        "inner",
        "a != b",
    )
    return (
        connected_components(pairs)
        .selectExpr("explode(array(node, root)) AS doc_id", "root AS region")
        .distinct()
    )


@dataclass(frozen=True)
class _ShingleRanker:
    """Ranks all shingles by document frequency and computes each document's prefix in that order.

    A shingle's *rank* is 0 if it occurs in only one document. Otherwise it is the document frequency followed by a
    hash of those documents' ids, so all shingles of a shared passage have the same rank. Any ordering keeps the
    result exact as long as a shingle always gets the same rank, so short hashes and saturating counts are sufficient.
    """

    shingle_words: int
    percent: int
    buckets: int

    def ask(self, block_id: int, docs: pa.Table) -> pa.Table:
        hashes, offsets = shingle_sets(docs["text"], self.shingle_words)
        id_hashes = np.repeat(
            mix64(docs["doc_id"].to_numpy().view(np.uint64) + GOLDEN_RATIO_64).astype(
                "u2"
            ),
            np.diff(offsets),
        )
        shingles = Groups.of(hashes)
        return parcels.build_messages(
            block_id,
            parcels.hash_to_bucket(shingles.keys, self.buckets),
            shingle=shingles.keys.astype(np.uint32),
            holders=np.minimum(shingles.sizes, 255).astype(np.uint8),
            mark=shingles.reduce(id_hashes).astype(np.uint16),
        )

    def answer(self, bucket: int, requests: pa.Table) -> pa.Table:
        inbox = Inbox(requests)
        senders = inbox.senders("holders", np.uint8).astype(np.uint64)
        shingles = Groups.of(inbox.read("shingle", np.uint32).astype(np.uint64) << 32)
        doc_freq = np.minimum(
            shingles.reduce(inbox.read("holders", np.uint8).astype(np.uint64)), 0xFFFF
        )
        doc_set_hash = shingles.reduce(
            mix64(senders << 16 | inbox.read("mark", np.uint16))
        )
        return parcels.build_messages(
            bucket,
            senders,
            rank=shingles.spread(
                (doc_freq << 48 | doc_set_hash >> 16) * (doc_freq > 1)
            ),
        )

    def profile(self, _: int, docs: pa.Table, responses: pa.Table) -> pa.Table:
        hashes, offsets = shingle_sets(docs["text"], self.shingle_words)
        ranks = Groups.of(hashes).spread(Inbox(responses).read("rank", np.uint64))
        sizes = np.diff(offsets)
        # A match lacks at most this many of a set's shingles, so it must overlap a prefix of max_missing + 1.
        max_missing = sizes * (100 - self.percent) // 100
        n_unshared = arrays.row_sums(ranks == 0, offsets)
        is_candidate = (sizes > 0) & (n_unshared <= max_missing)
        rarest = [()] * len(docs)
        for row in np.flatnonzero(is_candidate):
            prefix = np.sort(ranks[offsets[row] : offsets[row + 1]])[
                : max_missing[row] + 1
            ]
            rarest[row] = np.unique(prefix[prefix > 0]).view(np.int64)
        digests = np.column_stack(
            [
                arrays.row_sums(values, offsets)
                for values in (hashes, mix64(hashes + GOLDEN_RATIO_64))
            ]
        )
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_shingles": sizes,
                "digest": arrays.to_binary(digests, np.arange(len(offsets))),
                "rarest": pa.array(rarest, pa.list_(pa.int64())),
                # A set with this many unshared shingles can only match a smaller set.
                "aloof": n_unshared * (100 + self.percent)
                > sizes * (100 - self.percent),
                "shingles": pc.if_else(
                    is_candidate, arrays.to_binary(hashes, offsets), b""
                ),
            }
        )

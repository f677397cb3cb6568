"""MinHash signatures and near-duplicate clustering; see Broder, "On the resemblance and containment of documents".

A signature holds the minimum hash of a text's shingles under each of many random permutations. Two signatures match
at a given position with a probability equal to the Jaccard similarity of the shingle sets.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm import arrays
from tickerlake.llm.corpus import broadcast_if_small, deduplicate_by_id
from tickerlake.llm.jaccard_join import jaccard_components
from tickerlake.llm.regions import RegionJoin
from tickerlake.llm.scratch import Scratch, stored
from tickerlake.llm.voronoi import Space
from tickerlake.llm.words import SHINGLE_WORDS, shingle_sets, shingles, text_udf
from tickerlake.operators.aggregate import summarise
from tickerlake.operators.components import connected_components
from tickerlake.operators.joins import join_lookup

VALUE_BYTES = 4


@dataclass(frozen=True)
class MinHash:
    """Signatures of ``bands * rows`` values. By default two texts of similarity 0.75 share a band 99.9% of the time."""

    bands: int = 26
    rows: int = 5
    shingle_words: int = SHINGLE_WORDS
    seed: int = 0

    @property
    def size(self) -> int:
        return self.bands * self.rows

    def signature(self, text: Column | str) -> Column:
        """Return the full text's signature as binary. Null, empty and blank texts get a signature with all bits set."""
        return text_udf(self._signatures, "binary")(text)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate Jaccard similarity as the fraction of positions at which two signatures match."""
        width = F.lit(VALUE_BYTES)
        positions = F.sequence(F.lit(1), F.lit(self.size * VALUE_BYTES), width)
        matches = F.filter(
            positions,
            lambda pos: F.substr(left, pos, width) == F.substr(right, pos, width),
        )
        return F.size(matches) / self.size

    def band_keys(self, signature: Column | str) -> Column:
        """Return one hash for each LSH band of a signature."""
        width = F.lit(self.rows * VALUE_BYTES)
        positions = F.sequence(F.lit(1), F.lit(self.size * VALUE_BYTES), width)
        return F.transform(
            positions, lambda pos: F.xxhash64(pos, F.substr(signature, pos, width))
        )

    def _signatures(self, texts: pa.Array) -> pa.Array:
        """Compute signatures with multiply-add-shift hashing.

        The upper half of ``a * x + b`` modulo 2^64 is strongly universal for 32-bit ``x`` (Dietzfelbinger).
        """
        hashes, offsets = shingles(texts, self.shingle_words)
        seeds = np.arange(2 * self.size, dtype=np.uint64) + np.uint64(
            2 * self.size * self.seed + 1
        )
        keys = hashes >> 32
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        min_hashes = np.full((len(texts), self.size), 0xFFFFFFFF, ">u4")
        permuted = np.empty_like(keys)
        for pos, (a, b) in enumerate(
            arrays.mix64(seeds * arrays.GOLDEN_RATIO_64).reshape(-1, 2)
        ):
            np.multiply(keys, a, out=permuted)
            permuted += b
            min_hashes[nonempty_rows, pos] = (
                np.minimum.reduceat(permuted, offsets[nonempty_rows]) >> 32
            )
        return arrays.to_binary(min_hashes, np.arange(len(offsets)))


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), percent: int = 75
) -> DataFrame:
    """Return each document's ``doc_id`` and ``cluster_id`` (the minimum id reachable through verified links).

    Documents that share a band are candidates, and are linked if the exact Jaccard similarity of their shingles is
    at least ``percent`` per cent. Identical texts are processed as one. Each member of an LSH bucket is verified
    against the bucket's minimum-id document. Buckets that remain split go to the exact join, so no candidate pair is
    missed and a hot bucket's pairs are never enumerated. A null or blank text is a singleton cluster. Rows are
    deduplicated with :func:`deduplicate_by_id`, other columns are ignored, and empty input returns no rows.
    """
    docs = deduplicate_by_id(docs.selectExpr("bigint(doc_id)", "text"))
    with Scratch(docs.sparkSession) as scratch:
        nonblank_docs = docs.filter(F.col("text").rlike(r"\S"))
        signatures = nonblank_docs.select(
            "doc_id",
            F.unhex(F.md5("text")).alias("digest"),
            minhash.signature("text").alias("s"),
        )
        banded = scratch.keep(
            signatures.select("doc_id", "digest", minhash.band_keys("s").alias("bands"))
        )
        canonical_ids = summarise(banded, ["digest"], {"b": "min(doc_id)"})
        duplicates = join_lookup(
            banded.selectExpr("doc_id AS a", "digest"),
            canonical_ids,
            ["digest"],
            "inner",
            "a != b",
        )

        postings = banded.join(
            canonical_ids.selectExpr("b AS doc_id"), "doc_id"
        ).selectExpr("doc_id", "explode(bands) band")
        shared_bands = summarise(
            postings, ["band"], {"leader": "min(doc_id)", "n": "count(*)"}
        ).filter("n > 1")
        buckets = scratch.keep(join_lookup(postings, shared_bands, ["band"], "inner"))
        texts = scratch.keep(
            docs.join(
                broadcast_if_small(scratch.keep(buckets.select("doc_id").distinct())),
                "doc_id",
            )
        )
        verified_links = scratch.keep(
            _verify_candidates(buckets, texts, minhash.shingle_words, percent)
        )

        unresolved = scratch.keep(
            texts.join(
                _unresolved_bucket_members(buckets, verified_links), "doc_id", "semi"
            )
        )
        components = jaccard_components(
            unresolved, minhash.shingle_words, RegionJoin(Space(percent))
        )
        links = (
            duplicates.select("a", "b")
            .union(verified_links)
            .union(components.select("doc_id", "component_id"))
        )
        return stored(_assign_clusters(docs.select("doc_id"), links))


def _verify_candidates(
    buckets: DataFrame, texts: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return the pairs of document ``a`` and bucket leader ``b`` that meet the similarity threshold."""

    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        sides = (shingle_sets(side, shingle_words) for side in (left, right))
        pairs = list(
            zip(
                *(np.split(hashes, offsets[1:-1]) for hashes, offsets in sides),
                strict=True
            )
        )
        overlap = np.array(
            [len(np.intersect1d(x, y, assume_unique=True)) for x, y in pairs]
        )
        return pa.array(
            100 * overlap
            >= percent * (np.array([len(x) + len(y) for x, y in pairs]) - overlap)
        )

    leaders_by_doc = summarise(
        buckets.filter("doc_id != leader"),
        ["doc_id"],
        {"leaders": "collect_set(leader)"},
    )
    pairs = texts.join(leaders_by_doc, "doc_id").selectExpr(
        "doc_id AS a", "text", "explode(leaders) AS b"
    )
    text_pairs = join_lookup(pairs, texts.toDF("b", "other"), ["b"], "inner")
    compared = text_pairs.select(
        "a", "b", text_udf(is_similar, "boolean")("text", "other").alias("similar")
    )
    return compared.filter("similar").drop("similar")


def _unresolved_bucket_members(buckets: DataFrame, links: DataFrame) -> DataFrame:
    """Return the members of buckets containing pairs that are neither verified nor connected."""
    members = _assign_clusters(buckets.filter("n > 2"), links)
    split_buckets = summarise(
        members, ["band"], {"divided": "min(cluster_id) != max(cluster_id)"}
    ).filter("divided")
    return (
        join_lookup(buckets, split_buckets, ["band"], "inner")
        .select("doc_id")
        .distinct()
    )


def _assign_clusters(df: DataFrame, links: DataFrame) -> DataFrame:
    roots = connected_components(links.filter("a != b")).toDF("doc_id", "root")
    return df.join(roots, "doc_id", "left").selectExpr(
        *df.columns, "coalesce(root, doc_id) AS cluster_id"
    )

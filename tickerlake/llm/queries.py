"""Predefined corpus jobs over a directory containing the ``documents``, ``labels`` and ``benchmark`` tables.

Each job runs one operator over all documents and returns a compact result, with texts and token ids reported as
checksums. Output files are written to a new scratch directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import (
    decontamination,
    jaccard_join,
    minhash,
    packing,
    pitman_yor,
    quality,
    repeats,
    sharding,
    token_files,
    toxicity,
)
from tickerlake.llm.corpus import BENCHMARK, DOCUMENTS, LABELS
from tickerlake.llm.tokens import vocabulary_path
from tickerlake.session import new_scratch_path

STREAM_END_ID = 2
PACKING_END_ID = 1
SHARDS = 8
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
QUALITY_THRESHOLD = 0.3


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's insult, contempt, threat and toxicity probabilities, and whether it is rejected."""
    docs = DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    classifier_chain = toxicity.fit_chain(
        docs, LABELS.read(spark, data_dir), cues=toxicity.CATEGORY_KEYWORDS
    )
    return toxicity.score_toxicity(docs, classifier_chain).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages found in earlier documents, and return word counts and a hash of each remaining text."""
    deduplicated_df = repeats.remove_repeats(
        DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    )
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s\s+|[\t-\r]", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as rANS-encoded token files, read them back and summarise each decoded document."""
    path = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        DOCUMENTS.read(spark, data_dir), path, vocabulary_path(), STREAM_END_ID
    )
    decoded_df = token_files.read_token_files(spark, path)
    return decoded_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarise the matching benchmark items."""
    contamination_df = decontamination.find_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shards with equal row counts, clustered by language, source and length, and list their documents."""
    docs = DOCUMENTS.read(spark, data_dir)
    path = new_scratch_path(spark, "shards")
    return sharding.write_shards(
        docs, path, SHARD_DIMENSIONS, SHARDS, then_by=["doc_id"]
    ).selectExpr(
        "doc_id",
        "octet_length(coalesce(text, '')) + 1L AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using MinHash LSH with exact verification."""
    return minhash.find_near_duplicates(DOCUMENTS.read(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the 20% holdout set."""
    docs = DOCUMENTS.read(spark, data_dir)
    labels = LABELS.read(spark, data_dir)
    model = quality.fit_quality(
        docs, labels.filter(~_is_held_out(5)), metadata=["n_chars"]
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return quality.score_quality(docs, model).select(
        "doc_id",
        _is_held_out(5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability and perplexity under a model trained with 10% of the corpus held out."""
    scores_df = pitman_yor.score_documents(
        DOCUMENTS.read(spark, data_dir), ~_is_held_out(10)
    )
    return scores_df.withColumn("learnt", ~F.col("learnt")).withColumnRenamed(
        "learnt", "held_out"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    chunks_df = packing.pack_documents(
        DOCUMENTS.read(spark, data_dir), vocabulary_path(), PACKING_END_ID
    )
    return chunks_df.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and match count from the exact similarity join."""
    return jaccard_join.jaccard_components(
        DOCUMENTS.read(spark, data_dir), count_links=True
    )


def _is_held_out(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == 0

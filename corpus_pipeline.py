"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` contains the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.sql import quoted
from tickerlake.llm import decontamination, jaccard_join, packing, repeats, toxicity
from tickerlake.llm.corpus import BENCHMARK, DOCUMENTS, LABELS
from tickerlake.llm.queries import PACKING_END_ID
from tickerlake.llm.scratch import stored
from tickerlake.llm.tokens import vocabulary_path
from tickerlake.session import get_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain fit on the labelled data in ``sf_dir``. Empty texts are kept."""
    chain = toxicity.fit_chain(
        DOCUMENTS.read(spark, sf_dir),
        LABELS.read(spark, sf_dir),
        cues=toxicity.CATEGORY_KEYWORDS,
    )
    return toxicity.drop_toxic(docs, chain)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest ID.

    Texts with no words are kept. Rows with a null ID are dropped.
    """
    return jaccard_join.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document and recompute ``n_chars``.

    Documents that have all their words removed are dropped.
    """
    deduped_df = repeats.remove_repeats(
        docs.selectExpr("doc_id", "text", "struct(* EXCEPT (text)) AS doc")
    )
    n_chars = F.expr("if(n_removed > 0, char_length(text), doc.n_chars)")
    filtered_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    updated_df = filtered_df.withColumn(
        "doc", F.col("doc").withField("n_chars", n_chars)
    )
    return updated_df.select("doc.*", "text").select(*map(quoted, docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning one row per chunk with its token IDs and their checksum.

    A null text is encoded as a single end-of-document token.
    """
    return packing.pack_documents(docs, vocabulary_path(), PACKING_END_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="folder of Parquet tables")
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(get_session(), arguments.data_dir).write.parquet(arguments.output)

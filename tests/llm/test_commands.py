"""Tests for the CLI and model persistence.

"zorg" is a placeholder for toxic language. Both it and the low-quality text are synthetic.
"""

import numpy as np
import pytest

from tests.llm.texts import TextGenerator, index_by_id
from tickerlake.llm import quality, toxicity
from tickerlake.llm.cli import main
from tickerlake.llm.token_files import read_token_files
from tickerlake.llm.tokens import vocabulary_path

TEXT_GENERATOR = TextGenerator()
FIRST, SECOND, THIRD = (TEXT_GENERATOR.text(120) for _ in range(3))
TEXTS = {
    1: FIRST,
    2: TEXT_GENERATOR.edited(FIRST, 1),
    3: SECOND,
    4: f"{THIRD} {SECOND}",
    5: None,
}
TOKEN_OPTIONS = ["--vocabulary", vocabulary_path(), "--end-id", "7"]


@pytest.fixture
def saved(tmp_path_factory):
    """Return a function that writes a DataFrame to a new Parquet directory and returns its path."""

    def write_parquet(df):
        df.write.parquet(path := str(tmp_path_factory.mktemp("input") / "rows"))
        return path

    return write_parquet


@pytest.fixture
def run(documents, saved, tmp_path_factory):
    """Return a function that runs a CLI command on a ``{doc_id: text}`` mapping and returns the output path."""

    def run_command(command, texts, *options):
        output_path = str(tmp_path_factory.mktemp("output") / command)
        main([command, saved(documents(texts)), output_path, *options])
        return output_path

    return run_command


def test_saved_models_score_new_documents(spark, table, saved, run):
    generator, suffixes = TextGenerator(), ["", " zorg" * 3, " $$$ ###" * 60]
    train_texts = {
        doc_id: generator.text(80) + suffixes[doc_id % 3] for doc_id in range(90)
    }
    labels_path = saved(
        table(
            "doc_id bigint, toxic boolean, quality boolean",
            *((n, n % 3 == 1, n % 3 < 2) for n in train_texts),
        )
    )
    new_texts = {
        doc_id: generator.text(80) + suffix for doc_id, suffix in enumerate(suffixes)
    }

    toxicity_model_path = run("fit-toxicity", train_texts, "--labels", labels_path)
    assert index_by_id(
        spark.read.parquet(run("drop-toxic", new_texts, "--model", toxicity_model_path))
    ).keys() == {0, 2}
    quality_model_path = run("fit-quality", train_texts, "--labels", labels_path)
    scores = index_by_id(
        spark.read.parquet(
            run("score-quality", new_texts, "--model", quality_model_path)
        )
    )
    assert {doc_id for doc_id, row in scores.items() if row.score > 0.5} == {0, 1}
    with pytest.raises(ValueError, match="does not hold a quality model"):
        run("score-quality", new_texts, "--model", toxicity_model_path)


@pytest.mark.parametrize("labelled", [0, 60])
def test_model_save_and_load_preserves_scores(spark, documents, tmp_path, labelled):
    generator = TextGenerator()
    docs = documents(
        {n: generator.text(50) + " zorg" * (n % 2) for n in range(60)}
    ).selectExpr("*", "length(text) AS n")
    labels = docs.selectExpr(
        "doc_id", "doc_id % 2 AS toxic", "doc_id % 2 AS quality"
    ).filter(f"doc_id < {labelled}")
    toxicity_model = toxicity.fit_chain(docs, labels, cues=toxicity.CATEGORY_KEYWORDS)
    quality_model = quality.fit_quality(
        docs, labels, metadata=["n"], settings=quality.Settings(steps=20)
    )
    for model, score_fn in (
        (toxicity_model, toxicity.score_toxicity),
        (quality_model, quality.score_quality),
    ):
        model.save(spark, path := str(tmp_path / score_fn.__name__))
        assert index_by_id(
            score_fn(docs, type(model).load(spark, path))
        ) == index_by_id(score_fn(docs, model))


def test_cleaning_commands(spark, table, saved, run):
    def get_output_texts(command, *options):
        return {
            doc_id: row.text
            for doc_id, row in index_by_id(
                spark.read.parquet(run(command, TEXTS, *options))
            ).items()
        }

    benchmark_options = [
        "--benchmark",
        saved(table("item_id bigint, text string", (1, THIRD))),
    ]
    assert get_output_texts("deduplicate").keys() == {1, 3, 4, 5}
    assert get_output_texts("cut-repeats")[4] == f"{THIRD} "
    assert get_output_texts("decontaminate", *benchmark_options).keys() == {1, 2, 3, 5}
    assert get_output_texts("decontaminate", *benchmark_options, "--cut") == TEXTS | {
        4: SECOND
    }


def test_cluster_perplexity_and_shard_commands(spark, run):
    clusters = index_by_id(spark.read.parquet(run("cluster", TEXTS)))
    assert [clusters[doc_id].cluster_id for doc_id in TEXTS] == [1, 1, 3, 4, 5]
    scores = index_by_id(
        spark.read.parquet(run("perplexity", TEXTS, "--learn-from", "doc_id = 1"))
    )
    assert scores[1].perplexity < scores[2].perplexity < scores[3].perplexity
    shards = index_by_id(
        spark.read.parquet(run("shard", TEXTS, "--by", "doc_id", "--shards", "5"))
    )
    assert [shards[doc_id].shard for doc_id in TEXTS] == [0, 1, 2, 3, 4]


def test_token_commands(spark, run, library_ids):
    expected = {doc_id: [*library_ids(text), 7] for doc_id, text in TEXTS.items()}
    decoded = index_by_id(
        read_token_files(spark, run("tokenise", TEXTS, *TOKEN_OPTIONS))
    )
    assert {
        doc_id: np.frombuffer(row.ids, "<u4").tolist()
        for doc_id, row in decoded.items()
    } == expected
    sequences = spark.read.parquet(
        run("pack", TEXTS, *TOKEN_OPTIONS, "--pad-id", "0", "--capacity", "256")
    ).collect()
    assert {len(row.ids) for row in sequences} == {4 * 256}
    assert sum(row.n_tokens for row in sequences) == sum(map(len, expected.values()))


def test_existing_output_path_raises_before_reading_input(spark, tmp_path):
    with pytest.raises(FileExistsError):
        main(["deduplicate", str(tmp_path / "missing"), str(tmp_path)])

"""Integration tests for the built-in jobs and the corpus pipeline, using the test datasets."""

import pytest

import corpus_pipeline
from tests.comparison import assert_same_table, run_sql
from tests.llm.texts import (
    TextGenerator,
    index_by_id,
    find_components,
    brute_force_neighbours,
)
from tickerlake.definitions import get_sql_definition
from tickerlake.llm import queries, toxicity
from tickerlake.llm.corpus import BENCHMARK, DOCUMENTS, LABELS
from tickerlake.llm.scratch import stored


@pytest.mark.parametrize("name", ["repeated_passages", "benchmark_contamination"])
def test_job_matches_sql_definition(spark, data_dir, name):
    assert_same_table(
        getattr(queries, name)(spark, data_dir).toArrow(),
        run_sql(get_sql_definition(name), data_dir),
    )


def test_jaccard_join_matches_brute_force(spark, smallest_data_dir):
    neighbours = brute_force_neighbours(
        dict(
            DOCUMENTS.read(spark, smallest_data_dir).select("doc_id", "text").collect()
        )
    )
    actual = index_by_id(queries.jaccard_components(spark, smallest_data_dir))
    expected = {
        doc_id: (root, len(neighbours[doc_id]))
        for doc_id, root in find_components(neighbours).items()
    }
    assert {
        doc_id: (row.component_id, row.n_links) for doc_id, row in actual.items()
    } == expected


def test_quality_model_accuracy_on_held_out_documents(spark, data_dir):
    predictions_df = queries.quality_scores(spark, data_dir).join(
        LABELS.read(spark, data_dir), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(predicted = quality))")
        .first()[0]
        > 0.93
    )


def test_toxicity_chain_accuracy_on_held_out_documents(spark, data_dir):
    docs = DOCUMENTS.read(spark, data_dir)
    labels = LABELS.read(spark, data_dir)
    chain = toxicity.fit_chain(
        docs, labels.filter("doc_id % 4 != 0"), cues=toxicity.CATEGORY_KEYWORDS
    )
    predictions_df = toxicity.score_toxicity(
        docs.join(labels.filter("doc_id % 4 = 0"), "doc_id"), chain
    )
    assert predictions_df.selectExpr("avg(int(int(rejected) = toxic))").first()[0] > 0.9


def test_each_stage_drops_only_targeted_documents(spark, table, tmp_path):
    generator = TextGenerator()
    clean = {doc_id: generator.text(150) for doc_id in range(60)} | {60: None, 61: ""}
    # "zorg" is a placeholder for toxic language. Both it and the benchmark item are synthetic.
    toxic = {doc_id: generator.text(100) + " zorg" * 3 for doc_id in range(100, 112)}
    benchmark_text = generator.text(30)
    unique_text = generator.text(200)
    duplicates = {200: clean[1], 201: generator.edited(clean[2], 1)}
    overlapping = {
        300: f"{unique_text} {clean[3]}",
        301: " ".join(clean[4].split()[:40]),
    }
    texts = (
        clean
        | toxic
        | duplicates
        | overlapping
        | {400: f"{generator.text(50)} {benchmark_text.upper()}"}
    )
    rows = [
        (doc_id, text, None, "web", len(text or ""), "extra")
        for doc_id, text in texts.items()
    ]
    docs = table(
        f"{DOCUMENTS.ddl}, n_removed string",
        *rows,
        rows[0],
        (None, "no id", None, None, None, None),
    )
    docs.write.parquet(DOCUMENTS.path(tmp_path))
    table(
        LABELS.ddl, *((n, 1, int(n in toxic)) for n in [*clean, *toxic][:-2])
    ).write.parquet(LABELS.path(tmp_path))
    table(BENCHMARK.ddl, (1, benchmark_text)).write.parquet(BENCHMARK.path(tmp_path))

    expected_ids = {*texts, None}
    columns = docs.columns
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1],
        [{*toxic}, {*duplicates, None}, {301}, {400}],
        strict=True,
    ):
        docs, expected_ids = (
            stored(stage(spark, docs, str(tmp_path))),
            expected_ids - dropped_ids,
        )
        assert (docs.columns, {row.doc_id for row in docs.collect()}) == (
            columns,
            expected_ids,
        )

    rows_by_id = index_by_id(docs)
    assert {doc_id: row.text for doc_id, row in rows_by_id.items()} == clean | {
        300: f"{unique_text} "
    }
    assert all(row.n_chars == len(row.text or "") for row in rows_by_id.values())
    assert {
        row.doc_id for row in corpus_pipeline.pack(spark, docs, str(tmp_path)).collect()
    } == expected_ids


def test_pipeline_runs_on_empty_tables(spark, table, tmp_path):
    for source in (DOCUMENTS, LABELS, BENCHMARK):
        table(source.ddl).write.parquet(source.path(tmp_path))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

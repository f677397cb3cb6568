import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    index_by_id,
    ascii_lower,
    assign_random_ids,
    sliding_windows,
)
from tickerlake.llm import decontamination
from tickerlake.llm.decontamination import (
    cut_contaminated,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def normalised_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 900])
def test_find_contamination_matches_brute_force(documents, table, broadcast_bytes):
    generator = TextGenerator()
    long_items = [generator.text(size) for size in (9, 10, 11, 25, 40, 60)]
    items = [
        *enumerate(
            [*long_items, long_items[3], "Two, WORDS!", "école", "?!", "", None],
            start=5,
        ),
        (None, "one"),
    ]
    overlapping_texts = [
        f"{generator.text(n % 3)} {', '.join(generator.random.choice(long_items).upper().split()[n % 4 : n % 50])} end"
        for n in range(200)
    ]
    texts = assign_random_ids(
        [*overlapping_texts, "ends with two", "words begin", *EDGE_CASE_TEXTS]
    )

    actual = index_by_id(
        find_contamination(
            documents(texts),
            table(BENCHMARK_SCHEMA, *items, items[0]),
            broadcast_bytes=broadcast_bytes,
        )
    )

    for doc_id, text in texts.items():
        words, matched_positions, item_ids = normalised_words(text), set(), set()
        for item_id, item_text in items:
            length = min(10, len(normalised_words(item_text)))
            item_ngrams = set(sliding_windows(normalised_words(item_text), length))
            for start in (
                pos
                for pos, ngram in enumerate(sliding_windows(words, length))
                if length and ngram in item_ngrams
            ):
                matched_positions.update(range(start, start + length))
                item_ids.add(item_id)
        row = actual[doc_id]
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(matched_positions),
            sorted(map(str, item_ids - {None})),
        )
        assert normalised_words(row.clean_text) == [
            word for pos, word in enumerate(words) if pos not in matched_positions
        ]
        assert matched_positions or row.clean_text == text


def test_hash_collision_does_not_cause_false_positive(monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "window_hashes",
        lambda hashes, length: np.zeros_like(hashes[length - 1 :]),
    )
    index = decontamination._BenchmarkIndex(
        pa.table({"item_id": ["1", "2"], "text": ["a b", "c d"]}), window=2
    )
    empty_spans = pa.array(
        [[], []], pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
    )
    results = decontamination._scan_for_contamination(
        SimpleNamespace(value=index), pa.array(["b a c", "x c d"]), empty_spans
    )
    assert [(row["n_hit"], row["new_items"]) for row in results.to_pylist()] == [
        (0, []),
        (2, ["2"]),
    ]


def test_handles_dirty_and_empty_input(untidy, table):
    benchmark = table(BENCHMARK_SCHEMA, (1, "W3 w4"), (2, "draft"))
    assert {row.text for row in drop_contaminated(untidy, benchmark).collect()} == {
        "no id",
        None,
    }
    cleaned_df = cut_contaminated(untidy, benchmark)
    assert cleaned_df.columns == untidy.columns
    assert sorted((row.text or "")[:11] for row in cleaned_df.collect()) == [
        "",
        "a ",
        "no id",
        *["w0 w1 w2 w5"] * 3,
    ]
    assert [
        row.n_hit for row in find_contamination(untidy, benchmark.limit(0)).collect()
    ] == [0] * 6
    assert find_contamination(untidy.limit(0), benchmark).collect() == []

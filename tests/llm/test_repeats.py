import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    index_by_id,
    assign_random_ids,
    sliding_windows,
    split_words,
)
from tickerlake.llm.repeats import find_longest_repeats, remove_repeats


def removed_by_brute_force(texts, window_size):
    seen, removed_positions = set(), {}
    for doc_id in sorted(texts):
        ngrams = sliding_windows(split_words(texts[doc_id]), window_size)
        removed_positions[doc_id] = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window_size)
        }
        seen.update(ngrams)
    return removed_positions


@pytest.mark.parametrize(("window", "first_length"), [(13, 4), (6, 3)])
def test_remove_repeats_matches_brute_force(documents, window, first_length):
    generator = TextGenerator()
    small_vocab_generator = TextGenerator(vocabulary=3)
    passages = [generator.text(size) for size in (5, 6, 12, 13, 14, 26, 80)]
    overlapping_texts = [
        f"{generator.text(n % 9)}\n{generator.random.choice(passages)}\t {generator.text(n % 4)} {generator.random.choice(passages)}"
        for n in range(150)
    ]
    adversarial_texts = [
        passages[-1].upper(),
        *(small_vocab_generator.text(60) for _ in range(30)),
    ]
    texts = assign_random_ids(
        [
            *overlapping_texts,
            *adversarial_texts,
            *[generator.text(30)] * 80,
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ]
    )

    result = index_by_id(
        remove_repeats(documents(texts), window, first_length, block_bytes=12_000)
    )

    assert result.keys() == texts.keys()
    for doc_id, removed_positions in removed_by_brute_force(texts, window).items():
        row, words = result[doc_id], split_words(texts[doc_id])
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))
        assert {
            pos for span in row.removed_spans for pos in range(*span)
        } == removed_positions
        assert split_words(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        assert removed_positions or row.text == texts[doc_id]


def test_preserves_whitespace_outside_removed_span(documents):
    texts = {1: "a b c", 2: "Title\n\na  b\nc\n  rest,\there"}
    assert (
        index_by_id(remove_repeats(documents(texts), window=3))[2].text
        == "Title\n\nrest,\there"
    )


def test_window_length_doubles_until_no_repeats_remain(documents):
    words = [f"w{i}" for i in range(300)]
    words_by_doc = {
        1: words[:100],
        2: words[30:100],
        3: words[:9] + words[100:200],
        4: words[200:] * 2,
    }
    repeats_df = find_longest_repeats(
        documents(
            {doc_id: " ".join(doc_words) for doc_id, doc_words in words_by_doc.items()}
        )
    )
    assert dict(repeats_df.collect()) == {1: 64, 2: 64, 3: 8}


def test_handles_dirty_and_empty_input(untidy):
    result = index_by_id(
        remove_repeats(
            untidy.selectExpr(
                "*", "now() AS spans", "map(1, array(struct(1))) AS nested"
            )
        )
    )
    assert {doc_id: (row.n_words, row.n_removed) for doc_id, row in result.items()} == {
        1: (40, 0),
        2: (40, 40),
        3: (0, 0),
    }
    assert {
        row[name] for row in result.values() for name in ("receiver", "carried", "a.b")
    } == {"extra"}
    assert remove_repeats(untidy.limit(0)).count() == 0

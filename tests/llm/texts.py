"""Synthetic random and edge-case texts, and pure-Python reference implementations of the word-level operations."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    "Two  words\r\n",
    "nul\x00inside and no break\vspace\ffeed",
    "Ünïcode ÉCOLE école é J̌ 漢字 🙂 ΣΑΣ İs",
    "x" * 5000,
    "x" * 4999 + "y",
    "echo " * 3000,
]


class TextGenerator:
    """Generate random text with a skewed word frequency distribution."""

    def __init__(self, seed: int = 0, vocabulary: int = 3000):
        self.random = random.Random(seed)
        self._words = [
            "".join(self.random.choices("aeiouklmnprst", k=2 + i % 9))
            for i in range(vocabulary)
        ]

    def words(self, count: int) -> list[str]:
        return [
            self._words[int(len(self._words) ** self.random.random()) - 1]
            for _ in range(count)
        ]

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split()
        for index in self.random.sample(range(len(words)), num_edits):
            words[index] = f"edit{self.random.randrange(10**9)}"
        return " ".join(words)


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(words: list[str], length: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = split_words(ascii_lower(text))
    return set(sliding_windows(words, min(5, len(words)))) if words else set()


def brute_force_neighbours(
    texts: dict[int, str | None], threshold_pct: int = 75
) -> dict[int, set[int]]:
    """Map each document ID to its near-duplicates by computing Jaccard similarity for all pairs."""
    shingles_by_id = {
        doc_id: set(map(hash, shingle_set(text))) for doc_id, text in texts.items()
    }
    neighbours = {doc_id: set() for doc_id in shingles_by_id}
    for a, shingles_a in shingles_by_id.items():
        for b, shingles_b in shingles_by_id.items():
            overlap = len(shingles_a & shingles_b) if a < b else 0
            if overlap and 100 * overlap >= threshold_pct * (
                len(shingles_a) + len(shingles_b) - overlap
            ):
                neighbours[a].add(b)
                neighbours[b].add(a)
    return neighbours


def find_components(neighbours: dict[int, set[int]]) -> dict[int, int]:
    roots = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack.extend(neighbours[node])
    return roots


def assign_random_ids(
    texts: Iterable[str | None], seed: int = 0
) -> dict[int, str | None]:
    """Return the texts keyed by random IDs, including negative and very large values."""
    texts = list(texts)
    ids = random.Random(seed).sample(range(-50, 3 * len(texts)), len(texts))
    return {
        doc_id * (10**15 if doc_id % 7 == 0 else 1): text
        for doc_id, text in zip(ids, texts, strict=True)
    }


def index_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id

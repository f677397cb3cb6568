import pytest
from tokenizers import Tokenizer

from tickerlake.llm.tokens import vocabulary_path


@pytest.fixture
def documents(table):
    """Return a factory that builds a documents DataFrame from a ``{doc_id: text}`` mapping."""
    return lambda texts: table("doc_id bigint, text string", *texts.items())


@pytest.fixture
def untidy(table):
    """Return dirty input data.

    Includes duplicate rows, an ID with conflicting texts, a null ID, and column names that collide with the
    operators' own columns.
    """
    colliding_columns = [
        "receiver",
        "row",
        "doc",
        "result",
        "carried",
        "count",
        "score",
        "n_words",
        "shard",
        "run",
        "`a.b`",
    ]
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(1, text), (1, text), (2, "a draft"), (2, text), (None, "no id"), (3, None)]
    schema = ", ".join(
        [
            "doc_id bigint, text string",
            *(f"{name} string" for name in colliding_columns),
        ]
    )
    return table(schema, *((*row, *["extra"] * len(colliding_columns)) for row in rows))


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that computes reference token IDs directly with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

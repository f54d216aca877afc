import os

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    """A byte-level BPE vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with nulls, empty, repeated and very long texts, a null id, and columns named like those that operators add."""
    words = [f"word{i * i % 997}" for i in range(3000)]
    long_text = " ".join(words) * 8
    rows = [
        (1, " ".join(words[:60]), "a", 1, "x"), (2, " ".join(words[:60]), "a", 2, "x"), (3, " ".join([*words[:59], "Other"]), None, None, "x"),
        (4, None, "b", 0, "x"), (5, "", "b", 0, None), (6, "one two", "b", 3, "x"), (7, "ONE\ttwo", "c", 3, "x"), (8, long_text, "a", 9, "x"),
        (8, long_text, "a", 9, "x"), (None, "no id here at all", None, 1, "x"), (10, "it's <|endoftext|> naïve 日本 \n\n  x", "c", 1, "x"),
        (11, "z" * 300_000, "c", 1, "x"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, shard string")

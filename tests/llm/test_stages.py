"""Stages of the corpus pipeline on small made-up documents, odd rows and empty tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelspark.llm import stages


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder whose labels call the documents with even ids good."""
    path = tmp_path_factory.mktemp("tables")
    spark.range(300).select(F.col("id").alias("doc_id"), (1 - F.col("id") % 2).cast("int").alias("quality")).write.parquet(f"{path}/labels.parquet")
    return str(path)


@pytest.fixture(scope="module")
def clashing(odd_docs):
    """Odd documents with columns named like those that the operators work with, and without a length."""
    names = ["score", "secrets", "row", "copies", "target", "source_size", "component", "words", "doc", "_score"]
    return odd_docs.select("*", *[F.lit(f"own {n}").alias(n) for n in names])


def test_bad_documents_go(spark, folder):
    def text(i):
        return " ".join(f"quiet river word{(i + k) % 7}" for k in range(20)) if i % 2 == 0 else " | ".join(f"BUY$$ {(i * k) % 9}!!" for k in range(30))

    docs = spark.createDataFrame([(i, text(i), 0.5) for i in range(400)], "doc_id long, text string, score double")
    kept = stages.keep_good(spark, docs, folder)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(range(0, 400, 2))


def test_one_row_of_each_group_stays(spark, folder):
    same, other = " ".join(f"w{i}" for i in range(30)), " ".join(f"v{i}" for i in range(30))
    rows = [(1, same), (1, same), (None, same), (2, same), (3, other), (None, other + " more"), (4, None), (5, ""), (6, "own words"), (None, "no id here"), (None, "no id here")]
    kept = stages.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), folder)
    assert Counter(map(tuple, kept.collect())) == Counter([(1, same), (3, other), (4, None), (5, ""), (6, "own words"), (None, "no id here")])


def test_secrets_are_masked_and_lengths_follow(spark, folder):
    # Made-up credentials.
    docs = spark.createDataFrame([(1, "login password=abc123def now", 28, "x"), (2, "nothing here", 12, "y")], "doc_id long, text string, n_chars long, secrets string")
    rows = {r["doc_id"]: r for r in stages.mask_secrets(spark, docs, folder).collect()}
    assert "abc123def" not in rows[1]["text"] and rows[1]["n_chars"] == len(rows[1]["text"]) and rows[1]["secrets"] == "x"
    assert tuple(rows[2]) == (2, "nothing here", 12, "y")


def test_copies_in_the_mix_are_whole_rows(spark, folder, clashing):
    mixed = stages.mix(spark, clashing, folder)
    assert mixed.columns == clashing.columns
    before, after = Counter(map(tuple, clashing.collect())), Counter(map(tuple, mixed.collect()))
    assert after and all(0 < n <= 2 * before[row] for row, n in after.items())


@pytest.mark.parametrize("stage", [stages.keep_good, stages.keep_one_of_each_group, stages.mask_secrets, stages.mix, stages.encode])
def test_odd_and_empty_tables(spark, folder, clashing, stage):
    added = ["ids"] if stage is stages.encode else []
    found = stage(spark, clashing, folder)
    assert found.columns == clashing.columns + added
    for r in found.collect():
        assert all(r[n] == f"own {n}" for n in ("score", "secrets", "row", "copies", "target", "words", "doc", "_score"))
    empty = stage(spark, clashing.limit(0), folder)
    assert empty.columns == clashing.columns + added and empty.count() == 0

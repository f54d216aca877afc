"""The training-data operators applied to whole tables of a folder, with production parameters.

Each job takes a session and the folder that holds the tables and returns one row per document or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm import bpe, class_model, quality, secret_scan, warc
from panelspark.llm.columns import n_words
from panelspark.llm.lexical_search import rank_documents
from panelspark.llm.mixing import mix_sources
from panelspark.llm.near_text import near_groups
from panelspark.llm.near_vectors import similar_vectors
from panelspark.llm.paragraphs import repeated_paragraphs
from panelspark.llm.sharding import shard_by_bytes
from panelspark.llm.vector_search import top_k
from panelspark.llm.token_alignment import align_tokens, count_links
from panelspark.session import scratch_folder
from panelspark.tables import read_table


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of near equal bytes, with each one's place in its shard."""
    sharded = shard_by_bytes(read_table(spark, folder, "documents"), 8)
    return sharded.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count and digests of its ids and of the text they decode to."""
    path = tokenizer_file()
    encoded = bpe.encode(read_table(spark, folder, "documents").select("doc_id", "text"), path)
    decoded = bpe.decode(encoded, path)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the training mix takes, next to its source's size and target."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", n_words(F.col("text")).alias("words"))
    return mix_sources(docs, F.col("words")).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels that the quality classifier may learn from; a third of the ids is held out."""
    return read_table(spark, folder, "labels").where(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) != 1)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether its label was held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit(docs, training_labels(spark, folder))
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    return quality.score(docs, model).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the patterns' finds, and all spans as text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.fit(docs))

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("secrets", lambda s: s["kind"] != "model")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(fixed).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of shingles and its group of near duplicates."""
    groups = near_groups(read_table(spark, folder, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every paragraph that repeats across documents, with its cluster and whether it is the one to keep."""
    return repeated_paragraphs(read_table(spark, folder, "documents"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's near duplicates within its label: how many, their component, and whether it is the one to keep."""
    found = similar_vectors(read_table(spark, folder, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one, by inner product of the vectors in steps of 1/256."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    finite = F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = rows.where(finite).select(F.col("vec_id").alias("id"), F.transform("x", lambda x: F.floor(x * 256)).alias("v"))
    found = top_k(vectors.where("id % 50 = 0"), vectors, 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 chance of every document's text under single words and under word classes, learned from nine tenths of the ids."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(10)) == 0, F.lit(False))
    model = class_model.fit(docs.where(~held_out))
    return class_model.score(docs, model).withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to a web archive and read back: size, digest, record type and what a revisit refers to."""
    archive = scratch_folder(spark, "archive")
    warc.write_archive(read_table(spark, folder, "pages"), archive)
    return warc.read_archive(spark, archive).select(F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share most with each benchmark passage, by weighted terms."""
    return rank_documents(read_table(spark, folder, "benchmark"), read_table(spark, folder, "documents"), 50)


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level BPE and a piece model cut every document: tokens, common groups, and how usual their links are."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    aligned = align_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), tokenizer_file(), pieces)
    groups = F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    counted = count_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", groups.alias("groups_sha256"), "pairs", "times"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

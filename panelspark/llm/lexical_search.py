"""Ranked lexical search: best-first over intervals of documents, bounded by range maxima of the posting lists.

Documents lie in blocks.  In a block every query term has a posting list of documents and impacts, with a
sparse table that gives the largest impact in any interval of documents at once.  An interval's bound is the sum of its
terms' maxima.  The interval with the highest bound is split at the document of its largest impact,
which is scored exactly, until no interval left can reach the ranking.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.columns import small_batches
from panelspark.session import materialise

# Runs of ASCII letters, digits and characters beyond ASCII, as UTF-8 bytes in lower case.
_TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
BLOCK_DOCS = 4096
BLOCK_POSTINGS = 1 << 22
SPLITS_AT_ONCE = 512
QUERY_BYTES = 4 << 20
SCALE = 1000
PLACE_BITS = 26


def terms_of(text: str | None) -> Iterator[bytes]:
    """The terms of a text in order; only A-Z are lower-cased."""
    return (m.group() for m in _TERM.finditer((text or "").encode().lower()))


def _hits(docs: DataFrame, doc_id: str, text: str, wanted: dict[bytes, int]) -> DataFrame:
    """Every document's length in terms, and the query terms it holds with their numbers of occurrences."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for value in batch.column(1):
                seen = Counter(terms_of(value.as_py()))
                held = [(wanted[t], n) for t, n in seen.items() if t in wanted]
                lengths.append(seen.total())
                terms.append([t for t, _ in held])
                counts.append([n for _, n in held])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))], ["id", "n", "terms", "counts"])

    return docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(find, "id long, n long, terms array<int>, counts array<long>")


class Postings:
    """Posting lists of one block with a sparse table of range maxima.

    ``term``, ``doc`` and ``impact`` are aligned and sorted by term and document; ``doc`` counts from 0 in the block.
    A table entry holds the largest impact of a run of postings and, in its low bits, where that is.
    """

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, n_terms: int, n_docs: int):
        self.n_docs = n_docs
        self.doc, self.impact = doc, impact
        self.start = np.searchsorted(term, np.arange(n_terms + 1))
        longest = int(np.diff(self.start).max(initial=1))
        self.level_of = np.zeros(longest + 1, np.int64)
        self.level_of[1:] = np.log2(np.arange(1, longest + 1)).astype(np.int64)
        top = (impact << PLACE_BITS) | np.arange(len(impact))
        self.table = np.zeros((int(self.level_of[-1]) + 1, len(impact)), np.int64)
        self.table[0] = top
        for level in range(1, len(self.table)):
            half = 1 << (level - 1)
            self.table[level] = self.table[level - 1]
            np.maximum(self.table[level - 1, :-half], self.table[level - 1, half:], out=self.table[level, :-half])

    def maxima(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Largest impact, with its place, of the postings from ``left`` up to ``right``; 0 where there are none."""
        width = right - left
        level = self.level_of[width]
        some = width > 0
        low, high = np.where(some, left, 0), np.where(some, right - (1 << level), 0)
        return np.where(some, np.maximum(self.table[level, low], self.table[level, high]), 0)


def best_in_block(postings: Postings, terms: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents and scores of a block that can be among the ``k`` best for the terms, given that ``k`` others reach ``least``.

    Intervals are taken in batches, highest bounds first.  Those whose bound is under the score that ``k`` documents reach are
    dropped; equal ones stay, since ties go by id.
    """
    starts, ends = postings.start[terms], postings.start[terms + 1]
    held = ends > starts
    starts, ends = starts[held], ends[held]
    # Postings of each term before each document, so that an interval's postings are found without a search.
    before = np.zeros((len(starts), postings.n_docs + 1), np.int64)
    for row, a, b in zip(before, starts.tolist(), ends.tolist()):
        row[postings.doc[a:b] + 1] = 1
    np.cumsum(before, axis=1, out=before)
    before += starts[:, None]
    before = before.T.copy()

    left, right = starts[None, :], ends[None, :]
    top = postings.maxima(left, right)
    bound = (top >> PLACE_BITS).sum(1)
    found_docs, found_scores = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    reached = np.empty(0, np.int64)
    while True:
        live = bound >= max(least, 1)
        if not live.any():
            break
        left, right, top, bound = left[live], right[live], top[live], bound[live]
        if len(bound) > SPLITS_AT_ONCE:
            first = np.argpartition(-bound, SPLITS_AT_ONCE)
            now, later = first[:SPLITS_AT_ONCE], first[SPLITS_AT_ONCE:]
        else:
            now, later = np.arange(len(bound)), np.empty(0, np.int64)
        doc = postings.doc[top[now].max(1) & ((1 << PLACE_BITS) - 1)]
        at, after = before[doc], before[doc + 1]
        score = np.where(after > at, postings.impact[np.minimum(at, len(postings.impact) - 1)], 0).sum(1)
        good = score >= least
        found_docs.append(doc[good])
        found_scores.append(score[good])
        reached = np.concatenate([reached, score[good]])
        if len(reached) >= k:
            reached = np.partition(reached, len(reached) - k)[len(reached) - k:]
            least = max(least, int(reached[0]))
        new_left, new_right = np.concatenate([left[now], after]), np.concatenate([at, right[now]])
        new_top = postings.maxima(new_left, new_right)
        left, right = np.concatenate([left[later], new_left]), np.concatenate([right[later], new_right])
        top = np.concatenate([top[later], new_top])
        bound = np.concatenate([bound[later], (new_top >> PLACE_BITS).sum(1)])
    docs, scores = np.concatenate(found_docs), np.concatenate(found_scores)
    good = scores >= least
    return docs[good], scores[good]


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    first = np.lexsort((ids, -scores))[:k]
    return ids[first], scores[first]


def _search(hits: DataFrame, queries: list[tuple[int, np.ndarray]], weight: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The best documents of every task's blocks for every query."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
        held: list[pa.RecordBatch] = []

        def finish() -> None:
            rows = pa.Table.from_batches(held).combine_chunks()
            ids = rows.column("id").to_numpy()
            n = rows.column("n").to_numpy()
            lists = rows.column("terms").combine_chunks()
            doc = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
            term, tf = lists.flatten().to_numpy(), rows.column("counts").combine_chunks().flatten().to_numpy()
            order = np.lexsort((doc, term))
            term, doc, tf = term[order], doc[order], tf[order]
            length = 50 + (50 * n * n_docs) // max(n_terms, 1)
            impact = weight[term] * ((1_000_000_000 * tf) // (SCALE * tf + 20 * length[doc]))
            if not len(impact):
                return
            postings = Postings(term, doc, impact, len(weight), len(ids))
            for i, (_, terms) in enumerate(queries):
                known, scores = best[i]
                docs, new = best_in_block(postings, terms, k, int(scores[-1]) if len(scores) == k else 1)
                best[i] = _best(np.concatenate([known, ids[docs]]), np.concatenate([scores, new]), k)

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= BLOCK_DOCS or sum(len(b.column(2).flatten()) for b in held) >= BLOCK_POSTINGS:
                finish()
                held.clear()
        if held:
            finish()
        for (item, _), (ids, scores) in zip(queries, best):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item), pa.int64()), pa.array(ids, pa.int64()), pa.array(scores, pa.int64())], ["item_id", "id", "score"])

    return hits.mapInArrow(search, "item_id long, id long, score long")


def _merged(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each item: first within 64 parts by id, then of these, so that no task gets all candidates of an item."""
    order = [F.desc("score"), F.asc("id")]
    part = F.row_number().over(Window.partitionBy("item_id", F.pmod(F.xxhash64("id"), F.lit(64))).orderBy(*order))
    found = found.withColumn("rank", part).where(F.col("rank") <= k)
    return found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).where(F.col("rank") <= k)


def rank_documents(items: DataFrame, docs: DataFrame, k: int = 50, item_id: str = "item_id", doc_id: str = "doc_id", text: str = "text",
                   query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``k`` best documents for each item's text: ``item_id``, ``rank`` from 1, ``doc_id`` and whole-number ``score``.

    A document scores, for each different term that it shares with the item, the term's weight times a share that grows with
    the term's occurrences and falls with the document's length.  Weights and lengths are taken over all documents.
    Equal scores are ranked by id; documents that share no term are left out.

    Null texts have no terms.  Rows without an id count for the weights but are never found or asked for.  Repeated documents are ranked one by
    one, repeated items once.  Empty tables give no rows, and other columns are ignored.  Items are searched in
    blocks of about ``query_bytes`` of text, which bounds what every task holds of them.
    """
    spark = docs.sparkSession
    small_batches(spark)
    asked = items.where(F.col(item_id).isNotNull()).select(F.col(item_id).cast("long").alias("item_id"), F.col(text).alias("text")).dropDuplicates(["item_id"])
    asked = materialise(asked)
    total = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = math.ceil(total / query_bytes) or 1
    ranked = None
    for block in range(n_blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block).toArrow()
        texts = [set(terms_of(t)) for t in rows.column("text").to_pylist()]
        wanted = {t: i for i, t in enumerate(sorted(set().union(*texts)))}
        queries = [(i, np.array(sorted(wanted[t] for t in terms), np.int64)) for i, terms in zip(rows.column("item_id").to_pylist(), texts)]
        hits = materialise(_hits(docs, doc_id, text, wanted))
        n_docs, n_terms = hits.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        holding = hits.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df")).toArrow()
        df = np.zeros(len(wanted), np.int64)
        df[holding.column("term").to_numpy()] = holding.column("df").to_numpy()
        weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
        found = _merged(_search(hits.where("id is not null and n > 0"), queries, weight, n_docs, n_terms or 0, k), k)
        ranked = found if ranked is None else ranked.unionByName(found)
    return ranked.select("item_id", "rank", F.col("id").alias("doc_id"), "score")

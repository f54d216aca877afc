"""Alignment of the tokens that two tokenizers make of one text, by skipping along the diagonals where they agree.

Both token sequences cover the same bytes.  While the arrays of token ends agree at the current shift of places, tokens
match one to one; such stretches are jumped by doubling probes.  Where they differ, the smaller end moves on
until both meet again, and the shift changes.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from panelspark.llm.bpe import piece_bytes, plain_definition, stretches
from panelspark.llm.columns import small_batches
from panelspark.session import materialise

KNOWN_WORDS = 600_000
WORDS_AT_ONCE = 10_000
FREQUENT_PAIRS = 1 << 20
_ID_BITS = 32
_OF_B = 1 << 31
# The word splitting rule of byte-level BPE.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A single space between two other signs: neither tokenizer joins what lies before it with what follows.
_BREAK = re.compile(r"(?<=\S) (?=\S)")
# Characters beyond the Latin letters and their accents, and very long words.
_UNCOMMON = re.compile(r"[^\x00-\u036f]|\S{1000}")
_MADE = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"


class TwoTokenizers:
    """Encodes a space and a text by a byte-level BPE (A) and a piece model (B), which adds the space itself."""

    def __init__(self, definition: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True
        self.a_bytes = piece_bytes(definition)
        special = {token["id"] for token in json.loads(definition)["added_tokens"]}
        ranks = {piece: i for i, piece in enumerate(self.a_bytes) if i not in special}
        self.a_fast = Encoding("plain", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_length, self.b_length = (np.array([len(x) for x in table], np.int64) for table in (self.a_bytes, self.b_bytes))

        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("the piece model joins words across spaces")
        self.known: dict[str, bytes | None] = {}

    def encode_a(self, words: list[str]) -> list[list[int]]:
        """Ids of A.  The fast encoder has letter tables and word lengths of its own, so only common words go there."""
        fast = self.a_fast.encode_ordinary
        if not _UNCOMMON.search(" ".join(words)):
            return [fast(" " + w) for w in words]
        return [self.a.encode(" " + w, add_special_tokens=False).ids if _UNCOMMON.search(w) else fast(" " + w) for w in words]

    def learn(self, words: list[str]) -> None:
        """Keep the packed ids of new words, those of B marked by the highest bit; None where the tokens' bytes differ from a space and the word."""
        a, b = self.encode_a(words), self.b.encode(words, num_threads=1)
        flat = np.fromiter(chain.from_iterable(chain.from_iterable(zip(a, b))), "<u4")
        sizes = np.array([[len(x), len(y)] for x, y in zip(a, b)]).ravel()
        packed = (flat | np.repeat(np.tile(np.array([0, _OF_B], "<u4"), len(words)), sizes)).tobytes()
        ends = (4 * np.cumsum(sizes)[1::2]).tolist()
        self.known.update((w, packed[x:y]) for w, x, y in zip(words, [0, *ends], ends))

        def joined(ids: list[list[int]], table: list[bytes]) -> bytes:
            return b"".join(map(table.__getitem__, chain.from_iterable(ids)))

        whole = " ".join(["", *words]).encode()
        if not joined(a, self.a_bytes) == whole == joined(b, self.b_bytes):
            for word, x, y in zip(words, a, b):
                if not joined([x], self.a_bytes) == (" " + word).encode() == joined([y], self.b_bytes):
                    self.known[word] = None

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of A and of B for all texts in a row, and how many of each every text has.

        An empty text and one that either tokenizer changes have none.  Each word is encoded once while it is known.
        """
        split = [_BREAK.split(t) if t else [] for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = list(set(chain.from_iterable(split)).difference(self.known))
        for at in range(0, len(new), WORDS_AT_ONCE):
            self.learn(new[at:at + WORDS_AT_ONCE])
        packed = []
        for words in split:
            found = list(map(self.known.__getitem__, words))
            packed.append(b"" if None in found else b"".join(found))
        flat = np.frombuffer(b"".join(packed), "<u4")
        of_b = flat >= _OF_B
        ends = np.cumsum([0, *map(len, packed)]) // 4
        b_before = np.append(0, np.cumsum(of_b))[ends]
        return flat[~of_b].astype(np.int64), (flat[of_b] - np.uint32(_OF_B)).astype(np.int64), np.diff(ends - b_before), np.diff(b_before)


@lru_cache(maxsize=1)
def _tokenizers(definition: str, model: bytes) -> TwoTokenizers:
    return TwoTokenizers(definition, model)


def walk(a: list[int], b: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The irregular groups of two lists of token ends that finish together.

    Gives four numbers for each such group, its first places in ``a`` and ``b`` and the places after its last, and the places of all pairs of
    overlapping tokens inside these groups.  All other tokens match one to one.
    """
    groups, link_a, link_b = [], [], []
    i = j = 0
    n, m = len(a), len(b)
    while i < n:
        if a[i] == b[j]:
            i += 1
            j += 1
            step = 1
            while i + step <= n and a[i:i + step] == b[j:j + step]:
                i += step
                j += step
                step *= 2
            while step > 1:
                step //= 2
                if i + step <= n and a[i:i + step] == b[j:j + step]:
                    i += step
                    j += step
            continue
        groups += (i, j)
        x, y = a[i], b[j]
        while x != y:
            link_a.append(i)
            link_b.append(j)
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        link_a.append(i)
        link_b.append(j)
        i += 1
        j += 1
        groups += (i, j)
    return groups, link_a, link_b


def align(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Last place in A and in B of every group, and the places in A and in B of every pair of overlapping tokens, all in text order."""
    groups, link_a, link_b = walk(a_ends.tolist(), b_ends.tolist())
    a0, b0, a1, b1 = np.array(groups, np.int64).reshape(-1, 4).T
    # The stretches between irregular groups, at the shift that holds there.
    start, stop = np.append(0, a1), np.append(a0, len(a_ends))
    length = stop - start
    single = np.arange(length.sum()) + np.repeat(start - np.append(0, np.cumsum(length)[:-1]), length)
    matched = single + np.repeat(np.append(0, b1) - start, length)
    last_a, last_b = np.zeros(len(a_ends), bool), np.zeros(len(b_ends), bool)
    last_a[single] = last_a[a1 - 1] = last_b[matched] = last_b[b1 - 1] = True
    link_a, link_b = np.concatenate([single, np.array(link_a, np.int64)]), np.concatenate([matched, np.array(link_b, np.int64)])
    # Every link moves on by one place, in A, in B or, at the end of a group, in both.
    place = link_a + link_b - np.append(0, np.cumsum(last_a))[link_a]
    ordered = np.empty((2, len(place)), np.int64)
    ordered[:, place] = link_a, link_b
    return np.flatnonzero(last_a), np.flatnonzero(last_b), *ordered


class GroupText:
    """Writes groups as text: ids of A, a bar, ids of B; groups are parted by semicolons."""

    def __init__(self, n_a: int, n_b: int):
        self.n_a, self.n_b = n_a, n_b
        self.pieces = np.array([f"{i}{sign}".encode() for n, signs in ((n_a, ",|"), (n_b, ",;\n")) for sign in signs for i in range(n)])

    def write(self, a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray, text_ends: np.ndarray) -> list[bytes]:
        """The groups of each text; ``text_ends`` are the places after its last token in ``b``."""
        before_a, before_b = np.append(0, cut_a + 1), np.append(0, cut_b + 1)
        code = np.empty(len(a) + len(b), np.int64)
        place_a = np.arange(len(a)) + np.repeat(before_b[:-1], np.diff(before_a))
        place_b = np.arange(len(b)) + np.repeat(before_a[1:], np.diff(before_b))
        code[place_a] = a
        code[place_b] = b + 2 * self.n_a
        code[place_a[cut_a]] += self.n_a
        code[place_b[cut_b]] += self.n_b
        code[place_b[text_ends - 1]] += self.n_b
        return self.pieces[code].tobytes().translate(None, b"\0").split(b"\n")[:-1]


def align_tokens(docs: DataFrame, bpe_path: str, piece_path: str, text: str = "text") -> DataFrame:
    """``docs`` with the alignment of the tokens that two tokenizers make of a space and the text.

    Adds the numbers of tokens ``n_a`` and ``n_b``, of groups between common token ends and of links, the ``groups`` as text
    (``a1,a2|b1;a3|b2,b3``), and the distinct linked id pairs (A's id in the upper 32 bits) with their ``times``.  Special tokens' names in a text are plain text.

    Null and empty texts, and those that a tokenizer doesn't give back byte for byte, have no tokens.  Repeated rows are aligned
    alike; columns of ``docs`` named like the added ones are replaced.
    """
    small_batches(docs.sparkSession)
    definition = plain_definition(bpe_path)
    with open(piece_path, "rb") as f:
        model = f.read()

    @F.arrow_udf(f"struct<{_MADE.replace(' ', ':').replace(',:', ',')}>")
    def aligned(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        both = _tokenizers(definition, model)
        writer = GroupText(len(both.a_bytes), len(both.b_bytes))
        for column in columns:
            counts, groups, pairs, times = [], [], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for texts in stretches(value.as_py() or "" for value in column):
                a, b, n_a, n_b = both.encode(texts)
                cut_a, cut_b, link_a, link_b = align(np.cumsum(both.a_length[a]), np.cumsum(both.b_length[b]))
                a_ends, b_ends = np.cumsum(n_a), np.cumsum(n_b)
                group_ends = np.searchsorted(cut_a, a_ends)
                link_ends = a_ends + b_ends - group_ends
                written = iter(writer.write(a, b, cut_a, cut_b, np.unique(b_ends[b_ends > 0])))
                groups += [next(written) if n else b"" for n in n_b.tolist()]
                linked = (a[link_a] << _ID_BITS) | b[link_b]
                found = [np.unique(linked[x:y], return_counts=True) for x, y in pairwise([0, *link_ends.tolist()])]
                pairs += [pair for pair, _ in found]
                times += [n for _, n in found]
                counts.append([n_a, n_b, np.diff(group_ends, prepend=0), np.diff(link_ends, prepend=0), [len(pair) for pair, _ in found]])
            counts = np.concatenate(counts, axis=1).astype(np.int64) if counts else np.empty((5, 0), np.int64)
            offsets = pa.array(np.append(0, np.cumsum(counts[4])), pa.int32())
            yield pa.StructArray.from_arrays(
                [*map(pa.array, counts[:4]), pa.array(groups, pa.binary()).cast(pa.string()), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(pairs))),
                 pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(times).astype(np.int32)))],
                [field.split()[0] for field in _MADE.split(", ")])

    return _unpacked(docs, aligned(F.col(text)), _MADE)


def _unpacked(df: DataFrame, made: F.Column, fields: str) -> DataFrame:
    """``df`` with each field of a struct as a column, in place of any of that name."""
    names = [field.split()[0] for field in fields.split(", ")]
    return df.withColumn("_made", made).withColumns({name: F.col(f"_made.{name}") for name in names}).drop("_made")


def count_links(aligned: DataFrame, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """``aligned`` with ``count_sum`` and ``n_best`` in place of the pairs.

    A pair's count is the number of links that hold it in the whole table.  ``count_sum`` adds up the counts of a row's links;
    ``n_best`` counts the links whose pair is the most common one of its B id, ties included.  At most ``frequent`` pairs, the
    most common ones, are sent to every task; the links of all others are joined to their counts.  Columns named like the added ones are replaced.
    """
    spark = aligned.sparkSession
    rows = materialise(aligned)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, sums = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            both = np.concatenate([pairs, batch.column(0).flatten().to_numpy()])
            times = np.concatenate([sums, batch.column(1).flatten().to_numpy()])
            pairs, place = np.unique(both, return_inverse=True)
            sums = np.bincount(place, times, len(pairs)).astype(np.int64)
            if len(pairs) > FREQUENT_PAIRS:
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(sums)], ["pair", "n"])
                pairs, sums = pairs[:0], sums[:0]
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(sums)], ["pair", "n"])

    counts = materialise(rows.select("pairs", "times").mapInArrow(totals, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")))
    b_id = F.col("pair").bitwiseAND((1 << _ID_BITS) - 1)
    most = counts.groupBy(b_id.alias("b")).agg(F.max("n").alias("most"))
    counts = materialise(counts.join(most, b_id == F.col("b")).select("pair", "n", (F.col("n") == F.col("most")).alias("best")))
    above = counts.agg(*[F.count_if(F.col("n") >= (1 << i)).alias(str(i)) for i in range(62)]).first()
    least = next(1 << i for i in range(62) if above[i] <= frequent)
    table = counts.where(F.col("n") >= least).toArrow().sort_by("pair")
    common = spark.sparkContext.broadcast([table.column(c).to_numpy() for c in ("pair", "n", "best")])

    made = "count_sum long, n_best long, rare array<long>, rare_times array<int>"

    @F.arrow_udf(f"struct<{made.replace(' ', ':').replace(',:', ',')}>")
    def looked_up(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        known, n, best = common.value
        for pairs, times in columns:
            row = np.repeat(np.arange(len(pairs)), np.diff(pairs.offsets.to_numpy()))
            pair, k = pairs.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
            place = np.minimum(np.searchsorted(known, pair), max(len(known) - 1, 0))
            found = known[place] == pair if len(known) else np.zeros(len(pair), bool)
            total, top = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
            np.add.at(total, row[found], k[found] * n[place[found]])
            np.add.at(top, row[found], k[found] * best[place[found]])
            offsets = pa.array(np.append(0, np.cumsum(np.bincount(row[~found], minlength=len(pairs)))).astype(np.int32))
            yield pa.StructArray.from_arrays(
                [pa.array(total), pa.array(top), pa.ListArray.from_arrays(offsets, pa.array(pair[~found])), pa.ListArray.from_arrays(offsets, pa.array(k[~found].astype(np.int32)))],
                ["count_sum", "n_best", "rare", "rare_times"])

    scored = _unpacked(rows, looked_up("pairs", "times"), made).drop("pairs", "times")
    scored = materialise(scored.withColumn("_row", F.monotonically_increasing_id()))
    links = scored.select("_row", F.explode(F.arrays_zip("rare", "rare_times")).alias("r")).select("_row", F.col("r.rare").alias("pair"), F.col("r.rare_times").alias("k"))
    rest = links.join(counts, "pair").groupBy("_row").agg(F.sum(F.col("k") * F.col("n")).alias("_sum"), F.sum(F.when(F.col("best"), F.col("k")).otherwise(0)).alias("_top"))
    return scored.join(rest, "_row", "left").withColumns({
        "count_sum": F.col("count_sum") + F.coalesce("_sum", F.lit(0)), "n_best": F.col("n_best") + F.coalesce("_top", F.lit(0)),
    }).drop("_row", "_sum", "_top", "rare", "rare_times")

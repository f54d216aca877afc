"""Byte-level BPE encoding and decoding with a table of distinct words.

Texts repeat a small set of words, so each distinct word is counted once,
the frequent ones are encoded once, and their ids are put back at every
position where they occur.  Decoding joins ids to the bytes of their pieces.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelspark.llm.columns import small_batches
from panelspark.session import materialise

TABLE_WORDS = 1 << 17
TABLE_WORD_BYTES = 64
TASK_WORDS = 400_000
STRETCH_CHARS = 1 << 21
LAST_LETTER_PLANE = 0x40000  # Unicode has no letters or numbers from here on
LETTER, NUMBER, SPACE, OTHER = 0, 1, 2, 3
_SPACES = [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Endings that byte-level BPE splits off as words of their own.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


def character_classes(tokenizer: Tokenizer) -> np.ndarray:
    """Class of every code point, as the tokenizer's own word splitter has it (Unicode versions differ between libraries)."""
    classes = np.full(0x110000, OTHER, np.uint8)
    for start in range(0, LAST_LETTER_PLANE, 1 << 9):
        points = [c for c in range(start, start + (1 << 9)) if not 0xD800 <= c < 0xE000 and c != 10]
        if not points:
            continue
        for lead, kind in (("a", LETTER), ("1", NUMBER)):
            spans = tokenizer.pre_tokenizer.pre_tokenize_str("\n".join(lead + chr(c) for c in points))
            joined = np.array([s[1][0] for s in spans if s[1][1] - s[1][0] == 2 and s[1][0] % 3 == 0], np.int64) // 3
            classes[np.array(points)[joined]] = kind
    classes[_SPACES] = SPACE
    return classes


def split_points(text: str, classes: np.ndarray) -> np.ndarray:
    """Start of every word of a text, in characters: the byte-level BPE split rule, for all characters at once.

    A word is a run of letters, numbers or other signs with one space before it, if any.  A longer
    run of white space keeps all but its last character, and an apostrophe that begins a word takes a contraction's ending.
    """
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kind = classes[points]
    change = np.ones(len(kind), bool)
    change[1:] = kind[1:] != kind[:-1]
    begins = change.copy()
    starts = np.flatnonzero(change & (kind != SPACE))
    before = starts[starts > 0] - 1
    before = before[kind[before] == SPACE]
    begins[before] = True  # the last white space before a word begins something new,
    joined = before[points[before] == 32]
    begins[joined + 1] = False  # and a plain space belongs to that word
    quotes = np.flatnonzero(begins & (points == 39))
    for at in quotes.tolist():
        ending = text[at + 1:at + 3]
        for c in _CONTRACTIONS:
            if ending.startswith(c):
                stop = at + 1 + len(c)
                # A sign run such as '' never gets here: its second sign is no letter.
                begins[at + 1:stop] = False
                if stop < len(begins):
                    space_joins = points[stop] == 32 and stop + 1 < len(begins) and kind[stop + 1] != SPACE
                    begins[stop] = True if kind[stop] != SPACE or space_joins else begins[stop]
                break
    return np.flatnonzero(begins)


class Words:
    """Splits texts into words and special tokens; made once for each task."""

    def __init__(self, definition: str, classes: np.ndarray):
        # A task has one core; more threads would take those of other tasks.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = _tokenizer(definition)
        self.classes = classes
        self.special = {t["content"]: t["id"] for t in json.loads(definition)["added_tokens"]}

    def parts(self, text: str) -> Iterator[str | int]:
        """The stretches between special tokens, and the special tokens' ids."""
        found = [(at, s) for s in self.special if (at := text.find(s)) >= 0]
        while found:
            at, special = min(found, key=lambda x: (x[0], -len(x[1])))
            if at:
                yield text[:at]
            yield self.special[special]
            text = text[at + len(special):]
            found = [(at, s) for s in self.special if (at := text.find(s)) >= 0]
        if text:
            yield text

    def split(self, text: str) -> list[str | int]:
        words: list[str | int] = []
        for part in self.parts(text):
            if isinstance(part, int):
                words.append(part)
                continue
            cuts = split_points(part, self.classes).tolist()
            words += [part[a:b] for a, b in zip(cuts, [*cuts[1:], len(part)])]
        return words

    def encode(self, words: list[str]) -> list[bytes]:
        """Packed ids of each word."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        packed = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
        return [packed[4 * a:4 * b] for a, b in pairwise(accumulate(map(len, ids), initial=0))]


def stretches(texts: Iterable[str], most: int = STRETCH_CHARS) -> Iterator[list[str]]:
    """The texts in runs of about ``most`` characters, one text at least."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > most:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def plain_definition(path: str) -> str:
    """A tokenizer file's definition without truncation or padding."""
    with open(path, encoding="utf-8") as f:
        definition = json.load(f)
    if definition.get("normalizer") or definition["pre_tokenizer"]["type"] != "ByteLevel" or definition["pre_tokenizer"].get("add_prefix_space"):
        raise ValueError("only byte-level BPE without normaliser and prefix space is split into words here")
    return json.dumps(definition | {"truncation": None, "padding": None}, ensure_ascii=False)


def _count_words(docs: DataFrame, text: str, definition: str, classes: np.ndarray) -> DataFrame:
    """Every distinct word of all texts with its number of occurrences."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen = Words(definition, classes), Counter()

        def table() -> pa.RecordBatch:
            seen_words = [w for w in seen if isinstance(w, str)]
            return pa.RecordBatch.from_arrays([pa.array(seen_words, pa.string()), pa.array([seen[w] for w in seen_words], pa.int64())], ["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                seen.update(words.split(value.as_py() or ""))
                if len(seen) > TASK_WORDS:
                    yield table()
                    seen.clear()
        yield table()

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def word_table(docs: DataFrame, text: str, definition: str, classes: np.ndarray, most: int = TABLE_WORDS) -> dict[str, bytes]:
    """Ids of the most frequent words over all texts: at most ``most`` words of at most 64 bytes, each encoded once."""
    counts = materialise(_count_words(docs, text, definition, classes).where(F.octet_length("word") <= TABLE_WORD_BYTES))
    above = counts.agg(*[F.count_if(F.col("n") >= (1 << i)).alias(str(i)) for i in range(48)]).first()
    least = next(1 << i for i in range(48) if above[i] <= most)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(definition, classes)
        for batch in batches:
            ids = pa.array(words.encode(batch.column(0).to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["word", "ids"])

    table = counts.where(F.col("n") >= least).select("word").mapInArrow(encode, "word string, ids binary").toArrow()
    return dict(zip(table.column(0).to_pylist(), table.column(1).to_pylist()))


def encode(docs: DataFrame, tokenizer_path: str, text: str = "text", ids: str = "ids", table_words: int = TABLE_WORDS) -> DataFrame:
    """``docs`` with column ``ids``: the text's token ids as packed little-endian 32-bit integers.

    The ids equal those of the tokenizers library without added special tokens, truncation or padding; special
    tokens that stand in a text get their id.  The table of frequent words is sent to every task; its size is
    bounded by ``table_words``.  Rarer words have no such bound, so each is encoded where it
    occurs, once for a stretch of rows.  Null and empty texts have no ids.  Repeated rows are encoded alike.
    """
    small_batches(docs.sparkSession)
    definition = plain_definition(tokenizer_path)
    classes = character_classes(_tokenizer(definition))
    table = docs.sparkSession.sparkContext.broadcast(word_table(docs, text, definition, classes, table_words))

    @F.arrow_udf("binary")
    def encoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = Words(definition, classes)
        frequent = table.value | {i: np.array([i], "<u4").tobytes() for i in words.special.values()}
        known = dict(frequent)
        for column in columns:
            out = []
            for texts in stretches(value.as_py() or "" for value in column):
                split = [words.split(t) for t in texts]
                new = list(set(chain.from_iterable(split)).difference(known))
                known.update(zip(new, words.encode(new)))
                out += [b"".join(map(known.__getitem__, s)) for s in split]
                if len(known) > len(frequent) + TASK_WORDS:
                    known = dict(frequent)
            yield pa.array(out, pa.binary())

    return docs.withColumn(ids, encoded(F.col(text)))


def piece_bytes(definition: str) -> list[bytes]:
    """The bytes that each id stands for.  Byte-level pieces write printable Latin-1 bytes as themselves and the others, in order, from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    vocabulary = _tokenizer(definition).get_vocab(with_added_tokens=True)
    pieces = [b""] * (max(vocabulary.values()) + 1)
    for piece, i in vocabulary.items():
        pieces[i] = bytes(byte_of[c] for c in piece) if all(c in byte_of for c in piece) else piece.encode()
    return pieces


def decode(docs: DataFrame, tokenizer_path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with column ``text``: the packed ``ids`` joined to their pieces; special tokens are kept.

    Null and empty ids give an empty text, ids outside the vocabulary nothing, and bytes
    that are no UTF-8 the replacement character.
    """
    definition = plain_definition(tokenizer_path)

    @F.arrow_udf("string")
    def decoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = piece_bytes(definition)
        n = len(pieces)
        for column in columns:
            out = []
            for value in column:
                numbers = np.frombuffer(value.as_py() or b"", "<u4")
                out.append(b"".join(map(pieces.__getitem__, numbers[numbers < n].tolist())).decode("utf-8", "replace"))
            yield pa.array(out, pa.string())

    return docs.withColumn(text, decoded(F.col(ids)))

"""Finding secrets in texts: fixed patterns plus a linear-chain conditional random field over the words.

The field learns from the patterns' own finds how secrets and the words around them look,
and then also marks those that the patterns miss.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.columns import small_batches
from panelspark.llm.hashing import byte_rows, word_ends, word_hashes

OUTSIDE, BEGIN, INSIDE = 0, 1, 2
SAMPLE_DOCS = 20_000
WINDOW_WORDS = 24
PLAIN_EVERY = 5
WORD_BUCKETS, SHAPES = 1 << 12, 1 << 13
KINDS = ("assign", "access", "hex", "model")
_ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
_ASSIGN_WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(rb"[0-9a-f]{24,}")
_BETWEEN = b" \t\n\v\f\r\"'`()[]{}<>,;:."

# Feature tables, one after the other: shape, word, word before, the one before that, next word, whole text.
_TABLES = np.cumsum([0, SHAPES, WORD_BUCKETS, WORD_BUCKETS, WORD_BUCKETS, WORD_BUCKETS])
N_FEATURES = int(_TABLES[-1]) + 64


def pattern_spans(text: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, end, kind) of the patterns' finds in the bytes of a text, by start and then kind."""
    raw = text.tobytes()
    low = raw.lower()
    found = []
    if any(w in low for w in _ASSIGN_WORDS):
        found += [(m.start(), m.end(), 0) for m in _ASSIGN.finditer(raw) if m.end(2) - m.start(2) >= 6]
    if b"AKIA" in raw:
        found += [(m.start(), m.end(), 1) for m in _ACCESS.finditer(raw)]
    found += [(m.start(), m.end(), 2) for m in _HEX.finditer(raw)]
    return sorted(found, key=lambda s: (s[0], s[2]))


_DIGITS_UPPER, _HEX_OTHER = np.zeros(256, np.int64), np.zeros(256, np.int64)
_DIGITS_UPPER[48:58] = 1
_DIGITS_UPPER[65:91] = 1 << 32
_HEX_OTHER[97:103] = 1
_HEX_OTHER[103:123] = 1 << 32
_LENGTHS = np.array([4, 8, 12, 16, 20, 28, 44])


def features(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of every word (one row each) and the words' first and end bytes."""
    words, starts = word_hashes(text)
    n = len(words)
    if not n:
        return np.empty((0, 6), np.int32), starts, starts
    first, second = np.add.reduceat(_DIGITS_UPPER[text], starts), np.add.reduceat(_HEX_OTHER[text], starts)
    ends = word_ends(text, starts)
    length = ends - starts
    low = np.int64((1 << 32) - 1)
    counts = [first & low, first >> 32, second & low, second >> 32]
    shape = np.searchsorted(_LENGTHS, length)
    for count in (*counts, length - sum(counts)):
        shape = shape * 4 + np.where(count == 0, 0, np.minimum(1 + 3 * count // (length + 1), 3))
    bucket = (words % np.uint64(WORD_BUCKETS)).astype(np.int64)
    padded = np.concatenate([[0, 0], bucket, [0]])
    digits = int(counts[0].sum() * 100 // max(int(length.sum()), 1))
    whole = min(int(np.log2(n + 1)), 15) * 4 + int(np.searchsorted([1, 5, 20], digits, side="right"))
    columns = (shape, bucket, padded[1:-2], padded[:-3], padded[3:], np.full(n, whole))
    return np.column_stack([c + t for c, t in zip(columns, _TABLES)]).astype(np.int32), starts, ends


def tags_of(spans: list[tuple[int, int, int]], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Tags of the words that the spans touch."""
    tags = np.zeros(len(starts), np.int8)
    for start, end, _ in spans:
        a, b = np.searchsorted(ends, start, side="right"), np.searchsorted(starts, end)
        if not tags[a:b].any():
            tags[a:b] = INSIDE
            tags[a] = BEGIN
    return tags


@dataclass(frozen=True)
class Field:
    """Weights of a linear-chain conditional random field: per feature and tag, and per pair of tags."""

    weights: np.ndarray
    moves: np.ndarray

    def viterbi(self, scores: np.ndarray, from_start: bool, to_end: bool) -> np.ndarray:
        """Best tags for one stretch; beyond its ends lie outside words, or the text's ends."""
        best = scores[0] + (0 if from_start else self.moves[OUTSIDE])
        back = np.zeros(scores.shape, np.int8)
        for i in range(1, len(scores)):
            step = best[:, None] + self.moves
            back[i] = step.argmax(0)
            best = step.max(0) + scores[i]
        tags = np.zeros(len(scores), np.int8)
        tags[-1] = (best + (0 if to_end else self.moves[:, OUTSIDE])).argmax()
        for i in range(len(scores) - 1, 0, -1):
            tags[i - 1] = back[i, tags[i]]
        return tags

    def tag(self, rows: np.ndarray) -> np.ndarray:
        """The best tags of a whole text.

        Where outside leads by more than any change of neighbours can make up, the best path is
        outside, so only the stretches between such words need the recursion.
        """
        scores = self.weights[rows].sum(1)
        m = self.moves
        gain = max(m[a, y] + m[y, b] - m[a, 0] - m[0, b] for a in range(3) for b in range(3) for y in (1, 2))
        gain = max(gain, *(m[a, y] - m[a, 0] for a in range(3) for y in (1, 2)), *(m[y, b] - m[0, b] for b in range(3) for y in (1, 2)), 0)
        open_words = np.flatnonzero(scores[:, 1:].max(1) - scores[:, 0] >= -gain)
        tags = np.zeros(len(rows), np.int8)
        if len(open_words):
            for run in np.split(open_words, np.flatnonzero(np.diff(open_words) > 1) + 1):
                tags[run] = self.viterbi(scores[run], run[0] == 0, run[-1] == len(rows) - 1)
        return tags


def fit_field(rows: np.ndarray, tags: np.ndarray, steps: int = 60, rate: float = 0.3, penalty: float = 1e-3) -> Field:
    """Maximum likelihood on windows of equal length (``rows``: window, word, feature), by AdaGrad over forward-backward gradients."""
    n, length, width = rows.shape
    w, m = np.zeros((N_FEATURES, 3)), np.zeros((3, 3))
    w2, m2 = np.full_like(w, 1e-6), np.full_like(m, 1e-6)
    truth = np.eye(3)[tags]
    pairs = np.einsum("nla,nlb->ab", truth[:, :-1], truth[:, 1:])
    flat = rows.reshape(-1, width)
    for _ in range(steps):
        scores = w[rows].sum(2)
        scores -= scores.max(2, keepdims=True)
        up, moves = np.exp(scores), np.exp(m)
        ahead, behind = np.empty((length, n, 3)), np.empty((length, n, 3))
        ahead[0] = up[:, 0] / up[:, 0].sum(1, keepdims=True)
        for i in range(1, length):
            ahead[i] = (ahead[i - 1] @ moves) * up[:, i]
            ahead[i] /= ahead[i].sum(1, keepdims=True)
        behind[-1] = 1
        expected = np.zeros((3, 3))
        for i in range(length - 2, -1, -1):
            later = behind[i + 1] * up[:, i + 1]
            joint = ahead[i][:, :, None] * moves * later[:, None, :]
            expected += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
            behind[i] = later @ moves.T
            behind[i] /= behind[i].sum(1, keepdims=True)
        chance = ahead * behind
        chance /= chance.sum(2, keepdims=True)
        miss = (truth - chance.transpose(1, 0, 2)).reshape(-1, 3)
        slope = np.column_stack([np.bincount(flat.ravel(), np.repeat(miss[:, t], width), N_FEATURES) for t in range(3)]) - penalty * n * w
        step = pairs - expected - penalty * n * m
        w2 += (slope / n) ** 2
        m2 += (step / n) ** 2
        w += rate * slope / n / np.sqrt(w2)
        m += rate * step / n / np.sqrt(m2)
    return Field(w.astype(np.float32), m)


def fit(docs: DataFrame, text: str = "text", key: str = "doc_id", sample_docs: int = SAMPLE_DOCS) -> Field:
    """Learn from about ``sample_docs`` documents, picked by their id's hash: a window of
    words around each find of the patterns, and one from anywhere in a fifth of the texts.
    """
    small_batches(docs.sparkSession)
    share = min(1.0, sample_docs / max(docs.count(), 1))
    picked = docs.where(F.pmod(F.xxhash64(key, F.lit(7)), F.lit(1_000_000)) < int(share * 1_000_000)).select(text)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_out, tags_out = [], []
            for raw in byte_rows(batch.column(0)):
                rows, starts, ends = features(raw)
                if len(rows) < WINDOW_WORDS:
                    continue
                tags = tags_of(pattern_spans(raw), starts, ends)
                last = len(rows) - WINDOW_WORDS
                middle = [min(max(int(i) - WINDOW_WORDS // 2, 0), last) for i in np.flatnonzero(tags == BEGIN)[:8]]
                any_place = int(rows[:, 1].sum())
                for at in {*middle, *([any_place % (last + 1)] if any_place % PLAIN_EVERY == 0 else [])}:
                    rows_out.append(rows[at:at + WINDOW_WORDS].tobytes())
                    tags_out.append(tags[at:at + WINDOW_WORDS].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(rows_out, pa.binary()), pa.array(tags_out, pa.binary())], ["rows", "tags"])

    found = picked.mapInArrow(windows, "rows binary, tags binary").orderBy(F.xxhash64("rows"), "rows").toArrow()
    if not found.num_rows:
        return Field(np.zeros((N_FEATURES, 3), np.float32) + np.array([1, 0, 0], np.float32), np.zeros((3, 3)))
    rows = np.frombuffer(b"".join(found.column(0).to_pylist()), np.int32).reshape(-1, WINDOW_WORDS, 6)
    tags = np.frombuffer(b"".join(found.column(1).to_pylist()), np.int8).reshape(-1, WINDOW_WORDS)
    return fit_field(rows, tags)


def uncovered(text: np.ndarray, start: int, end: int, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The parts of a marked stretch outside the patterns' finds, without spaces around them; quotes, brackets and commas alone are no secret."""
    parts, at = [], start
    for a, b, _ in [*(s for s in spans if s[1] > start and s[0] < end), (end, end, 0)]:
        part = text[at:max(a, at)].tobytes()
        if part.strip(_BETWEEN):
            parts.append((at + len(part) - len(part.lstrip()), at + len(part.rstrip()), 3))
        at = max(at, b)
    return parts


def secret_spans(text: Column, field: Field) -> Column:
    """All secrets of a text: kind, start and end in characters, by start and then kind.

    The patterns' finds stay as they are; what the field marks beyond them is added, also where it completes a find.
    """
    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for column in columns:
            out = []
            for raw in byte_rows(column):
                fixed = pattern_spans(raw)
                found = list(fixed)
                rows, starts, ends = features(raw)
                tags = field.tag(rows) if len(rows) else np.empty(0, np.int8)
                marked = np.flatnonzero(tags)
                if len(marked):
                    cut = (np.diff(marked) > 1) | (tags[marked[1:]] == BEGIN)
                    for run in np.split(marked, np.flatnonzero(cut) + 1):
                        found += uncovered(raw, int(starts[run[0]]), int(ends[run[-1]]), fixed)
                    found.sort(key=lambda s: (s[0], s[2]))
                if found:
                    place = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
                    found = [(int(place[a]), int(place[b]), k) for a, b, k in found]
                out.append([{"kind": KINDS[k], "start": a, "end": b} for a, b, k in found])
            yield pa.array(out, kind)

    return spans(text)


def find_secrets(docs: DataFrame, field: Field, text: str = "text", column: str = "secrets") -> DataFrame:
    """``docs`` with the secrets of each whole text.  Null and empty texts have none."""
    small_batches(docs.sparkSession)
    return docs.withColumn(column, secret_spans(F.col(text), field))


def mask(text: Column, secrets: Column, mark: str = "<secret>") -> Column:
    """The text with every stretch that a secret covers replaced by ``mark``."""
    state = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    done = F.aggregate(secrets, state, lambda s, x: F.when(x["end"] <= s["at"], s).otherwise(F.struct(
        F.when(x["start"] >= s["at"], F.concat(s["out"], F.substring(text, s["at"] + 1, x["start"] - s["at"]), F.lit(mark))).otherwise(s["out"]).alias("out"),
        x["end"].alias("at"))))
    return F.when(F.size(secrets) > 0, F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))).otherwise(text)

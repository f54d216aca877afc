"""Token alignment against a plain comparison of byte ranges."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from panelspark.llm.bpe import piece_bytes, plain_definition
from panelspark.llm.token_alignment import align, align_tokens, count_links


@pytest.fixture(scope="module")
def pieces():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def spans(parts):
    ends = np.cumsum([len(p) for p in parts]).tolist()
    return list(zip([0, *ends[:-1]], ends))


def expected(texts, vocabulary, pieces):
    a_tokenizer = Tokenizer.from_file(vocabulary)
    a_tokenizer.encode_special_tokens = True
    a_bytes = piece_bytes(plain_definition(vocabulary))
    b_tokenizer = SentencePieceProcessor(model_file=pieces)
    rows = []
    for text in texts:
        a, b = a_tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids, b_tokenizer.encode(text or "")
        a_parts = [a_bytes[i] for i in a]
        b_parts = [bytes([int(p[3:5], 16)]) if b_tokenizer.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [b_tokenizer.id_to_piece(i)]]
        if not text or not b"".join(a_parts) == b"".join(b_parts) == (" " + text).encode():
            rows.append(((0, 0, 0, 0), "", []))
            continue
        a_spans, b_spans = spans(a_parts), spans(b_parts)
        cuts = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
        groups, start = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, (s, e) in zip(ids, found) if start <= s and e <= cut) for ids, found in ((a, a_spans), (b, b_spans))))
            start = cut
        links = [(i, j) for i, (s, e) in zip(a, a_spans) for j, (t, f) in zip(b, b_spans) if s < f and t < e]
        rows.append(((len(a), len(b), len(cuts), len(links)), ";".join(groups), links))
    count = Counter(pair for _, _, links in rows for pair in links)
    best = {}
    for (_, j), n in count.items():
        best[j] = max(best.get(j, 0), n)
    return [(*sizes, groups, sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links)) for sizes, groups, links in rows]


@pytest.mark.parametrize("frequent", [0, 20, 1 << 20])
def test_equals_comparing_all_ranges(spark, vocabulary, pieces, frequent):
    draw = random.Random(4)
    signs = ["a", "B", "é", " ", " ", "  ", "\n", "\t", "'s", "12", "日本", "😀", " ", "the", "tion", "un", "...", "\x1c", "ß", "́"]
    texts = ["".join(draw.choices(signs, k=draw.randrange(1, 40))) for _ in range(60)]
    texts += [None, "", " ", "x", "one two <|endoftext|> <s>", "a▁b", "The unbelievable internationalisation, isn't it? " * 4, "word\x00 end"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id long, text string, groups string")
    found = count_links(align_tokens(docs, vocabulary, pieces), frequent).orderBy("id").collect()
    got = [tuple(r[c] for c in ("n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum")) for r in found]
    assert got == expected(texts, vocabulary, pieces)


def test_stretches_and_irregular_groups():
    draw = np.random.default_rng(2)
    for _ in range(300):
        common = np.flatnonzero(draw.random(60) < 0.8) + 1
        total = np.append(common, 70)
        a, b = (np.unique(np.concatenate([total, draw.integers(1, 70, draw.integers(0, 6))])) for _ in range(2))
        cut_a, cut_b, link_a, link_b = align(a, b)
        assert a[cut_a].tolist() == b[cut_b].tolist() == np.intersect1d(a, b).tolist()
        a0, b0 = np.append(0, a[:-1]), np.append(0, b[:-1])
        links = {(i, j) for i in range(len(a)) for j in range(len(b)) if a0[i] < b[j] and b0[j] < a[i]}
        assert len(link_a) == len(links) and set(zip(link_a.tolist(), link_b.tolist())) == links


def test_odd_rows_and_empty_table(odd_docs, vocabulary, pieces):
    rows = count_links(align_tokens(odd_docs, vocabulary, pieces)).collect()
    assert len(rows) == odd_docs.count()
    assert all(r["n_links"] == r["n_a"] + r["n_b"] - r["n_groups"] and (r["n_a"] > 0) == bool(r["text"]) for r in rows)
    assert count_links(align_tokens(odd_docs.limit(0), vocabulary, pieces)).count() == 0

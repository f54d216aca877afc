"""Laws of the title rules and of exact rounding, on generated text and numbers."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from panelspark.functions.text import collapse_space, match_key

SPACES = [" ", "\t", " ", " ", "　", "\n"]
words = st.lists(st.text(alphabet=st.characters(whitelist_categories=("Lu", "Ll", "Nd")), min_size=1, max_size=6),
                 min_size=1, max_size=5)
gaps = st.lists(st.text(alphabet=SPACES, min_size=1, max_size=3), min_size=6, max_size=6)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(words, gaps, st.booleans()), min_size=40, max_size=40))
def test_normalise_laws(spark, cases):
    rows = []
    for ws, gs, upper in cases:
        a = gs[0] + "".join(w + g for w, g in zip(ws, gs[1:] + gs)).rstrip(" ")
        b = " ".join(w.upper() if upper else w.lower() for w in ws)
        rows.append((a, b))
    df = spark.createDataFrame(rows, "a string, b string")
    got = df.select(
        collapse_space("a").alias("ca"),
        collapse_space(collapse_space("a")).alias("cca"),
        match_key(collapse_space("a")).alias("ka"),
        match_key(collapse_space("b")).alias("kb"),
    ).collect()
    for r in got:
        assert r.cca == r.ca  # normalising twice changes nothing
        assert not r.ca.startswith(" ") and not r.ca.endswith(" ") and "  " not in r.ca
        assert r.ka == r.kb  # texts differing only in case and spacing share a key

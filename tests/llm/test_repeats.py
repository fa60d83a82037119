"""Removal of repeated passages against a plain loop over all strings, on made-up texts."""

from __future__ import annotations

import random

import numpy as np

from folia.llm.repeats import SuffixFamily, remove_repeats

LENGTH = 20


def plain(rows):
    """The same result from a dictionary of every string."""
    first, out = {}, []
    rank = lambda i: float("inf") if i is None else i
    for i, text in rows:
        raw = (text or "").encode()
        for p in range(len(raw) - LENGTH + 1):
            own = raw[p:p + LENGTH]
            first[own] = min(first.get(own, float("inf")), rank(i))
    for i, text in rows:
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for p in range(len(raw) - LENGTH + 1):
            if first[raw[p:p + LENGTH]] < rank(i):
                gone[p:p + LENGTH] = [True] * LENGTH
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.append((i, len(raw), sum(gone), spans, bytes(b for b, g in zip(raw, gone) if not g)))
    return sorted(out, key=str)


def removed(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, kept string, home int")
    return sorted(((*r[:4], bytes(r[4])) for r in remove_repeats(docs, length=LENGTH).collect()), key=str)


def test_repeats_match_a_plain_loop(spark):
    rng = random.Random(5)
    letters = lambda n: "".join(rng.choice("ab éç") for _ in range(n))
    passages = [letters(n) for n in (19, 20, 21, 60, 300)]
    rows = [(k, "".join(rng.choice([letters(rng.randint(0, 30)), rng.choice(passages)]) for _ in range(rng.randint(0, 12))))
            for k in range(60)]
    rows += [(60, rows[7][1]), (61, rows[7][1]), (62, None), (63, ""), (3, rows[5][1]), (3, rows[5][1]), (None, rows[9][1]), (None, "new" * 9),
             (64, "a" * 5000), (65, "b" + "a" * 3000 + "b"), (66, "ab" * 400), (67, "\0" * 50), (68, "\0" * 30 + "z")]
    assert removed(spark, rows) == plain(rows)


def test_an_empty_table_has_no_result(spark):
    assert removed(spark, []) == []


def test_levels_stay_few_and_find_earlier_owners():
    family, rng, first = SuffixFamily(), np.random.default_rng(1), {}
    for doc in range(64):
        own = rng.integers(0, 200, 30).astype("S4")
        found = family.add(own, np.full(30, doc))
        assert list(found) == [first.get(s, doc) < doc for s in own]
        for s in own:
            first.setdefault(s, doc)
    sizes = [len(strings) for strings, _ in family.levels]
    assert len(sizes) <= 8 and sum(sizes) == len(first)

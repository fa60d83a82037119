"""Hard negatives against a plain loop over all pairs, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from folia.llm.negatives import _Anchors, _code, hard_negatives


def plain(rows, anchor_every):
    kept = {}
    for i, vector, label in rows:
        if i is not None and label is not None and vector and all(x is not None and math.isfinite(x) for x in vector):
            own = (label, [math.floor(256 * x) for x in vector])
            kept[i] = min(kept.get(i, own), own)
    out = []
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    for i, (label, vector) in kept.items():
        if i % anchor_every:
            continue
        others = [(-score(vector, v), j, l) for j, (l, v) in kept.items() if j != i and len(v) == len(vector)]
        for p, positive, _ in sorted(o for o in others if o[2] == label)[:5]:
            fit = sorted(o for o in others if o[2] != label and 80 * -p <= 100 * -o[0] <= 100 * -p)[:5]
            out += [(i, positive, k + 1, o[1], -p, -o[0]) for k, o in enumerate(fit)]
    return sorted(out)


def mined(spark, rows, anchor_every):
    table = spark.createDataFrame([(*r, 1.0) for r in rows], "vec_id long, embedding array<float>, label int, score double")
    return sorted(map(tuple, hard_negatives(table, F.col("id") % anchor_every == 0).collect()))


def vectors(count, dim, seed):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((6, dim))
    x = centres[rng.integers(0, 6, count)] + 0.6 * rng.standard_normal((count, dim))
    return [(k, np.round(v * 8).tolist(), int(rng.integers(0, 3))) for k, v in enumerate(x)]


def test_negatives_match_a_plain_loop(spark):
    rows = [(i, [x / 8 for x in v], label) for i, v, label in vectors(400, 20, 1)]
    rows += [(400, [0.0] * 20, 1), (401, None, 1), (402, [], 1), (403, [1.0, None], 2), (404, [float("nan")] * 20, 1), (None, [1.0] * 20, 1),
             (410, [1.0, 2.0], 1), (420, [1.0, 2.0], 1), (421, [1.0, 1.75], 2), (430, rows[3][1], None), (5, rows[5][1], rows[5][2]), (440, rows[0][1], 1)]
    want = plain(rows, 10)
    assert len(want) > 200 and mined(spark, rows, 10) == want


def test_no_rows_or_no_anchors_give_no_result(spark):
    assert mined(spark, [], 10) == [] and mined(spark, [(1, [1.0], 1)], 10) == []


def test_intervals_hold_every_score():
    import pyarrow as pa
    x = np.random.default_rng(4).integers(-400, 400, (300, 33))
    batch = pa.RecordBatch.from_arrays([pa.array(range(300)), pa.array(["a"] * 300), pa.array(x.tolist()), pa.array([33] * 300, pa.int32())],
                                       names=["id", "label", "vector", "dim"])
    coded = next(_code([batch]))
    codes = np.frombuffer(b"".join(coded.column(4).to_pylist()), np.uint8).reshape(300, -1)
    low, high = _Anchors(np.arange(300), np.zeros(300), x).intervals(slice(0, 300), codes, coded.column(5).to_numpy(), coded.column(6).to_numpy())
    exact = x @ x.T
    assert (low <= exact).all() and (exact <= high).all()
    assert (high - low).mean() < 1.7 * np.outer(*[np.linalg.norm(x, axis=1)] * 2).mean()

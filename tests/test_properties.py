"""Property tests over random class sizes."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from folia.operators import  splits

CLASS_SIZES = st.dictionaries(st.sampled_from(["a", "B", "c c", "Ševina", "é"]), st.integers(1, 60),
                              min_size=1, max_size=4)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def manifest(spark, counts):
    # Made-up manifest rows: one file name per index in each class.
    rows = [(f"{label}/{i}.png", label) for label, n in counts.items() for i in range(n)]
    return spark.createDataFrame(rows, "sample_id string, label string")


@SETTINGS
@given(sizes=CLASS_SIZES, parts=st.integers(1, 6))
def test_stratified_split_sizes_are_exact(spark, sizes, parts):
    df = manifest(spark, sizes).repartition(parts)
    rows = splits.stratified_split(df).collect()
    assert len(rows) == sum(sizes.values()) and len({r["sample_id"] for r in rows}) == len(rows)
    total = sum(sizes.values())
    by_split = Counter(r["split"] for r in rows)
    assert by_split["train"] == int(Fraction(9, 10) * total)
    rest = total - by_split["train"]
    assert by_split["valid"] == rest // 2
    per = Counter((r["label"], r["split"]) for r in rows)
    for label, n in sizes.items():
        assert abs(per[(label, "train")] - Fraction(9, 10) * n) < 1

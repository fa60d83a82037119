"""Near copies among embedding vectors by sorted projection passes.

Each pass sorts the vectors of a label by a string of random hyperplane bits and
compares every vector with its next neighbours in that order; similar vectors share
long prefixes, so few passes bring each pair close at least once. The bits are taken
after the label's mean is subtracted: what all its vectors have in common would make
them share prefixes too. Verified pairs of all passes join components, and passes are
added until they join almost no more of them. Inside a component, which holds all links of its members,
blocks of vectors are multiplied with each other to count every link exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folia.llm.graph import components
from folia.llm.staging import staged

COSINE = 0.98
PASSES = 24
# Passes end when they join fewer than one component for so many linked vectors.
SETTLED = 1000
WINDOW = 32
BLOCK = 2000


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_list()).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of unit vectors by label and length, one or a few for each partition."""
    held = {}

    def out() -> pd.DataFrame:
        return pd.DataFrame([(label, dim, n, total) for (label, dim), (n, total) in held.items()],
                            columns=["label", "dim", "n", "total"])
    for rows in batches:
        for key, same in rows.groupby(["label", "dim"]):
            n, total = held.get(key, (0, 0.0))
            held[key] = n + len(same), total + _unit(same["vector"]).sum(axis=0)
        if len(held) > 2000:
            yield out()
            held.clear()
    if held:
        yield out()


def _mean(group: pd.DataFrame) -> pd.DataFrame:
    return group.head(1)[["label", "dim"]].assign(centre=[np.stack(group["total"].to_list()).sum(axis=0) / group["n"].sum()])


def _keys(first: int, passes: int):
    """For each vector and pass, the bits of 63 random hyperplanes as a number."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for dim, same in rows.groupby("dim"):
                x = _unit(same["vector"]) - np.stack(same["centre"].to_list())
                for p in range(first, first + passes):
                    planes = np.random.default_rng([p, dim]).standard_normal((dim, 63))
                    key = ((x @ planes > 0) @ (1 << np.arange(62, -1, -1, dtype=np.int64)))
                    yield same.assign(turn=p, key=key)[["turn", "label", "dim", "key", "node", "vector"]]
    return run


def _neighbours(window: int, cosine: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for rows in batches:
            rows = rows if last is None else pd.concat([last, rows], ignore_index=True)
            last = rows.tail(window)
            for _, same in rows.groupby(["turn", "label", "dim"], sort=False):
                x, node = _unit(same["vector"]), same["node"].to_numpy()
                for k in range(1, min(window, len(x) - 1) + 1):
                    near = np.flatnonzero(np.einsum("ij,ij->i", x[:-k], x[k:]) >= cosine)
                    if len(near):
                        yield pd.DataFrame({"a": node[near], "b": node[near + k]})
    return run


def _count(cosine: float):
    """Links of the vectors of one block with those of another (or its own)."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        x, own = _unit(group["vector"]), group["own"].to_numpy()
        i, j = group["i"].iloc[0], group["j"].iloc[0]
        a, b = np.flatnonzero(own == i), np.flatnonzero(own == j)
        copies = group["copies"].to_numpy()
        near = x[a] @ x[b].T >= cosine
        if i == j:
            np.fill_diagonal(near, False)
            return pd.DataFrame({"node": group["node"].to_numpy()[a], "n": near @ copies[b]})
        return pd.DataFrame({"node": group["node"].to_numpy()[np.concatenate([a, b])],
                             "n": np.concatenate([near @ copies[b], copies[a] @ near])})
    return run


def similar_vectors(vectors: DataFrame, cosine: float = COSINE, passes: int = PASSES, window: int = WINDOW) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``(vec_id, embedding, label)``.

    Vectors are compared when their labels are equal and not null and they have the same
    length. Null, empty and zero vectors and those with null or non-finite components link
    with nothing. Equal vectors are compared once, however many there are.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>").alias("vector"))
    sound = rows.filter(
        F.col("label").isNotNull() & (F.size("vector") > 0)
        & F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists("vector", lambda v: v != 0)).withColumn(
        "digest", F.sha2(F.concat_ws(",", F.col("vector").cast("array<string>")), 256))
    nodes = staged(sound.groupBy("label", "digest").agg(
        F.min(F.struct("vec_id", "vector")).alias("first"), F.count("*").alias("copies"))
        .select("label", "digest", F.col("first.vec_id").alias("node"), "first.vector", "copies",
                F.size("first.vector").alias("dim")), "vectors")
    kind = vectors.schema["label"].dataType.simpleString()
    sums = nodes.select("label", "dim", "vector").mapInPandas(_sums, f"label {kind}, dim int, n long, total array<double>")
    centres = staged(sums.groupBy("label", "dim").applyInPandas(_mean, f"label {kind}, dim int, centre array<double>"), "centres")
    centred = nodes.select("label", "dim", "node", "vector").join(centres, ["label", "dim"])
    order = ["turn", "label", "dim", "key", "node"]

    def near(first: int) -> DataFrame:
        turns = centred.mapInPandas(_keys(first, passes), f"turn int, label {kind}, dim int, key long, node long, vector array<double>")
        return staged(turns.repartitionByRange(*order).sortWithinPartitions(*order)
                      .mapInPandas(_neighbours(window, cosine), "a long, b long").distinct(), "pairs")

    pairs, first = near(0), passes
    labels = components(pairs)
    while True:
        more = near(first)
        of = lambda node: labels.select(F.col("node").alias(node), F.col("component").alias(f"{node}_in"))
        joining = staged(more.join(of("a"), "a", "left").join(of("b"), "b", "left")
                         .filter(F.coalesce("a_in", "a") != F.coalesce("b_in", "b")).select("a", "b"), "joining")
        joined = joining.count()
        if joined:
            pairs, first = pairs.union(joining), first + passes
            labels = components(pairs)
        if joined * SETTLED <= labels.count():
            break
    linked = staged(labels.join(nodes.select("node", "vector", "copies", "dim"), "node"), "linked")
    blocks = linked.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    counted = (linked.join(blocks, "component").withColumn("own", own)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
               .groupBy("component", "i", "j").applyInPandas(_count(cosine), "node long, n long")
               .groupBy("node").agg(F.sum("n").alias("n")))
    found = (sound.select("vec_id", "label", "digest")
             .join(nodes.select("label", "digest", "node", "copies"), ["label", "digest"])
             .join(labels, "node", "left").join(counted, "node", "left")
             .select("vec_id", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    return (rows.select("vec_id").join(found, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))

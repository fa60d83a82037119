"""Which tokens of two tokenizers stand for the same text, and how often.

Both tokenizers split the same bytes. Two tokens are linked where their bytes overlap,
and the places where tokens of both end cut them into groups.

1. One pass aligns all texts and counts the links of each pair of ids in each task.
2. The distinct pairs get a minimal perfect hash. Each task turns its counts into dense
   vectors indexed by it, which are summed in a tree. The pair itself stands beside its
   count, so that a lookup can be verified.
3. A second pass aligns the texts again and looks up the counts of their links.

Neither tokenizer joins a space to a character before it, so texts are cut there and a
task aligns each distinct part once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folia.llm.bpe import PATTERN
from folia.llm.perfect_hash import PerfectHash, build_shard, shard_of
from folia.llm.staging import staged
from folia.llm.words import text_slices

KNOWN_PARTS = 400_000
SHARD_PAIRS = 500_000
BLOCK = 1 << 16
# Pairs whose counts are looked up in one pass; more take further passes.
PAIRS_AT_ONCE = 1 << 22
VECTOR_TASKS = 64
BRANCHES = 8


def read_tokenizers(byte_level_path: str | None = None, piece_path: str | None = None) -> tuple[bytes, bytes]:
    """The files of a byte-level BPE tokenizer (JSON) and of a sentence piece model; both
    default to the ones in ``TOKENIZER_DIR``."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    found = []
    for path, name in ((byte_level_path, "byte_bpe_50k.json"), (piece_path, "piece_bpe_32k.model")):
        with open(path or os.path.join(folder, name), "rb") as f:
            found.append(f.read())
    return found[0], found[1]


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: printable characters
    for themselves, the others from code point 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Aligner:
    """Aligned parts of texts. Part ``k`` has ``numbers[k]`` tokens of either kind, groups and
    links, and its links are ``pairs[at[k]:at[k + 1]]``; part 0 is one that cannot be aligned."""

    def __init__(self, files: tuple[bytes, bytes], named: bool) -> None:
        """``named`` also writes out the groups of each part."""
        import regex
        import sentencepiece
        import tiktoken
        letters = _byte_letters()
        vocabulary = json.loads(files[0])
        special = {t["content"] for t in vocabulary["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in vocabulary["model"]["vocab"].items() if t not in special}
        self.encode_a = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.size_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.size_a[list(ranks.values())] = [len(t) for t in ranks]
        model = sentencepiece.SentencePieceProcessor(model_proto=files[1])
        # The model puts a space before each text that it reads, but not before an empty one.
        space = [model.piece_to_id("▁")]
        self.encode_b = lambda texts: [i for ids in model.encode([t[1:] for t in texts], num_threads=1) for i in ids or space]
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.size_b = np.array([len(b) for b in self.bytes_b])
        marked = lambda n: [f"{i}{mark}" for mark in ",|;" for i in range(n)]
        self.names = marked(len(self.size_a)), marked(len(self.size_b))
        self.crowded, self.apart = regex.compile(r"\s ").search, regex.compile(r"(?V1)(?<=\S)(?= )").split
        self.named = named
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.numbers, self.at, self.pairs, self.groups = np.zeros((1, 4), np.int64), np.zeros(2, np.int64), np.empty(0, np.int64), [""]

    def parts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The parts of all texts one after another and the offset of each text's parts. A text
        that is empty or has a part that cannot be aligned has none."""
        cut = []
        for text in texts:
            text = " " + text
            cut.append(self.apart(text) if self.crowded(text) else [" " + part for part in text[1:].split(" ")])
        if len(self.known) > KNOWN_PARTS:
            self.clear()
        # Parts can be read as one text where no white space of theirs meets.
        joined, closed, alone = [], [], []
        for part in set().union(*cut):
            if part not in self.known:
                (joined if not part[-1].isspace() else alone if part[-1] == " " or part[1:2].isspace() else closed).append(part)
        for parts in (joined + closed, *([part] for part in alone)):
            self._align(parts)
        found = [np.fromiter(map(self.known.__getitem__, own), np.int64, len(own)) if text else np.empty(0, np.int64)
                 for text, own in zip(texts, cut)]
        found = [own if own.all() else own[:0] for own in found]
        return np.concatenate(found or [np.empty(0, np.int64)]), np.cumsum([0, *map(len, found)])

    def _align(self, new: list[str]) -> None:
        text = "".join(new)
        raw, a = text.encode(), self.encode_a(text)
        b = self.encode_b(["".join(new[k:k + 16]) for k in range(0, len(new), 16)])  # its time grows faster than a text
        if b"".join(map(self.bytes_b.__getitem__, b)) != raw:
            half = len(new) // 2
            if half:
                self._align(new[:half])
                self._align(new[half:])
            else:
                self.known[text] = 0
            return
        if not new:
            return
        self.known.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
        a, b = np.array(a), np.array(b)
        end_a, end_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        stops = np.zeros(len(raw) + 1, np.uint8)
        stops[end_a] += 1
        stops[end_b] += 1
        ends, common = np.flatnonzero(stops), np.flatnonzero(stops == 2)
        part_ends = np.cumsum([len(p) if p.isascii() else len(p.encode()) for p in new])
        n_a, n_b, links, groups = (np.searchsorted(x, part_ends, side="right") for x in (end_a, end_b, ends, common))
        pairs = (a[np.searchsorted(end_a, ends)] << 32) | b[np.searchsorted(end_b, ends)]
        self.numbers = np.concatenate([self.numbers, np.diff(np.stack([n_a, n_b, groups, links], axis=1), axis=0, prepend=0)])
        self.at = np.concatenate([self.at, self.at[-1] + links])
        self.pairs = np.concatenate([self.pairs, pairs])
        if not self.named:
            return
        # Tokens by group, those of the first kind ahead; each names the mark that follows it.
        group = np.concatenate([np.searchsorted(common, end_a) * 2, np.searchsorted(common, end_b) * 2 + 1])
        order = np.argsort(group, kind="stable")
        last = np.append(np.diff(group[order]) > 0, True)
        kind = group[order] & 1
        token = np.concatenate([a, b])[order]
        mark = np.where(last, kind + 1, 0)
        named = [self.names[k][i] for k, i in zip(kind.tolist(), (token + mark * np.where(kind, len(self.size_b), len(self.size_a))).tolist())]
        at = [0, *(n_a + n_b).tolist()]
        self.groups += ["".join(named[x:y]) for x, y in zip(at, at[1:])]

    def links(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The links of the given parts one after another, and how many each has."""
        sizes = self.numbers[parts, 3]
        index = np.arange(sizes.sum()) + np.repeat(self.at[parts] - (np.cumsum(sizes) - sizes), sizes)
        return self.pairs[index], sizes


@lru_cache(maxsize=1)
def aligner(files: tuple[bytes, bytes], named: bool) -> Aligner:
    """The aligner that a Python worker keeps between its tasks."""
    return Aligner(files, named)


def _summed(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(pairs)
    pairs = pairs[order]
    heads = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])[:len(pairs)])
    return pairs[heads], np.add.reduceat(counts[order], heads) if len(heads) else counts


def _count_links(files):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, held, size = aligner(files, False), [], 0
        for batch in batches:
            for _, texts in text_slices(batch.column(0)):
                times = np.bincount(own.parts(texts.to_pylist())[0])
                parts = np.flatnonzero(times)
                pairs, sizes = own.links(parts)
                held.append(_summed(pairs, np.repeat(times[parts], sizes)))
                size += len(held[-1][0])
                if size > 2_000_000:
                    held = [_summed(*map(np.concatenate, zip(*held)))]
                    size = 0
        if held:
            pairs, counts = _summed(*map(np.concatenate, zip(*held)))
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "n"])
    return run


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    words, sizes = build_shard(rows["pair"].to_numpy())
    return pd.DataFrame({"shard": rows["shard"].iloc[:1], "words": [words.tobytes()], "sizes": [sizes.tobytes()]})


def _shards(shards: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.assign(shard=shard_of(rows["pair"].to_numpy(), shards))
    return run


def _vectors(numbers, size: int):
    """The counts of a task as blocks of a dense vector, with the pairs they belong to. Tasks
    deal their blocks to branches of the tree by how many pairs they hold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, np.ndarray] = {}
        branch = 0
        for batch in batches:
            branch = (branch + len(batch)) % BRANCHES
            pairs, counts = (c.to_numpy() for c in batch.columns)
            at = numbers.value(pairs)
            for block in np.unique(at // size):
                here = at // size == block
                own = blocks.setdefault(int(block), np.zeros((2, size), np.int64))
                np.add.at(own[0], at[here] % size, counts[here])
                own[1, at[here] % size] = pairs[here]
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(blocks), pa.int32()), pa.array([branch] * len(blocks), pa.int32()),
             pa.array([b.tobytes() for b in blocks.values()], pa.binary())], names=["block", "branch", "vector"])
    return run


def _add(rows: pd.DataFrame) -> pd.DataFrame:
    total = np.zeros((2, len(rows["vector"].iloc[0]) // 16), np.int64)
    for vector in rows["vector"]:
        own = np.frombuffer(vector, np.int64).reshape(2, -1)
        total[0] += own[0]
        np.maximum(total[1], own[1], out=total[1])
    return rows.head(1).assign(vector=[total.tobytes()])


def _highest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for vector in rows["vector"]:
            counts, pairs = np.frombuffer(vector, np.int64).reshape(2, -1)
            yield pd.DataFrame({"b": pairs & 0xFFFFFFFF, "most": counts}).groupby("b", as_index=False).max()


def _look_up(files, numbers, table, first: int, schema_names: list[str]):
    """Add to each text what the counts of one part of the pairs contribute."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(files, True)
        counts, pairs, best = table.value
        for batch in batches:
            for start, texts in text_slices(batch.column(1)):
                parts, at = own.parts(texts.to_pylist())
                distinct = np.flatnonzero(np.bincount(parts))
                index = np.searchsorted(distinct, parts)
                links, sizes = own.links(distinct)
                place = numbers.value(links) - first
                inside = (place >= 0) & (place < len(counts))
                place = np.where(inside, place, 0)
                inside &= pairs[place] == links
                totals = np.stack([inside & best[place], np.where(inside, counts[place], 0)]).astype(np.int64)
                sums = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(totals, axis=1)], axis=1)
                ends = np.cumsum(sizes)
                per_part = np.concatenate([own.numbers[distinct].T, sums[:, ends] - sums[:, ends - sizes]])
                running = np.concatenate([np.zeros((6, 1), np.int64), np.cumsum(per_part[:, index], axis=1)], axis=1)
                columns = list(running[:, at[1:]] - running[:, at[:-1]])
                rows = batch.slice(start, len(texts))
                if first == 0:
                    groups = pa.array(["".join(map(own.groups.__getitem__, parts[x:y].tolist()))[:-1] for x, y in zip(at, at[1:])], pa.string())
                else:
                    groups = rows.column(8)
                    columns = columns[:4] + [c + rows.column(k).to_numpy() for c, k in zip(columns[4:], (6, 7))]
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), *map(pa.array, columns), groups], names=schema_names)
    return run


def align_tokens(docs: DataFrame, files: tuple[bytes, bytes], id_col: str = "doc_id", text_col: str = "text",
                 pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """``(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)`` for every row.

    ``groups`` is the alignment as ``a1,a2|b1;a3|b2``. A link's count is how many links of all
    texts hold its pair of ids; ``n_best`` counts links whose count is the highest of their second id.
    Both tokenizers read a space and the text. Texts that are null or empty, or that a tokenizer
    does not give back byte for byte, have no tokens. Distinct pairs are
    bounded by the vocabularies, not by the texts; one pass looks up ``pairs_at_once`` of them.
    """
    spark, block = docs.sparkSession, min(BLOCK, pairs_at_once)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counted = staged(docs.select("text").mapInArrow(_count_links(files), "pair long, n long"), "links")
    distinct = staged(counted.select("pair").distinct(), "pairs")
    shards = max(1, -(-distinct.count() // SHARD_PAIRS))
    built = (distinct.mapInPandas(_shards(shards), "pair long, shard long").groupBy("shard")
             .applyInPandas(_build, "shard long, words binary, sizes binary").toPandas().set_index("shard"))
    empty = build_shard(np.empty(0, np.int64))
    function = PerfectHash([(np.frombuffer(built["words"][k], np.uint64), np.frombuffer(built["sizes"][k], np.int64))
                            if k in built.index else empty for k in range(shards)])
    numbers = spark.sparkContext.broadcast(function)
    branches = (counted.coalesce(VECTOR_TASKS).mapInArrow(_vectors(numbers, block), "block int, branch int, vector binary")
                .groupBy("block", "branch").applyInPandas(_add, "block int, branch int, vector binary"))
    dense = staged(branches.groupBy("block").applyInPandas(_add, "block int, branch int, vector binary").select("block", "vector"), "counts")
    highest = dense.mapInPandas(_highest, "b long, most long").groupBy("b").agg(F.max("most").alias("most")).toPandas()
    most = np.zeros(int(highest["b"].max() if len(highest) else 0) + 1, np.int64)
    most[highest["b"]] = highest["most"]

    names = ["id", "text", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    schema = f"id {docs.schema['id'].dataType.simpleString()}, text string, " + ", ".join(f"{n} long" for n in names[2:8]) + ", groups string"
    for first in range(0, max(1, function.count), pairs_at_once // block * block):
        blocks = dense.filter(F.col("block").between(first // block, first // block + pairs_at_once // block - 1)).orderBy("block").toPandas()["vector"]
        counts, pairs = np.concatenate([np.frombuffer(v, np.int64).reshape(2, -1) for v in blocks] or [np.zeros((2, 1), np.int64)], axis=1)
        table = spark.sparkContext.broadcast((counts, pairs, counts == most[pairs & 0xFFFFFFFF]))
        docs = docs.mapInArrow(_look_up(files, numbers, table, first, names), schema)
    return docs.drop("text")

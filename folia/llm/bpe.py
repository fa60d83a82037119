"""Byte-level BPE with DuckDB inside each partition.

Texts are cut by the tokenizer's split pattern, and each distinct word of a
partition is encoded once. In a recursive query the neighbouring tokens of all
unfinished words, by position, join the merge table; each word contracts its
leftmost pair of minimum rank, until no word has a pair left. Decoding joins token
positions with the vocabulary and concatenates in order.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folia.llm.words import text_slices

# The split pattern of the byte-level vocabularies in tiktoken's rank format.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORDS_AT_ONCE = 20_000
CACHED_PIECES = 400_000

ENCODE_SQL = """
WITH RECURSIVE tokens(word, ids, more) AS (
  SELECT word, ids, true FROM words
  UNION ALL
  SELECT t.word,
         CASE WHEN spot IS NULL THEN ids ELSE list_concat(ids[:spot - 1], [merged], ids[spot + 2:]) END,
         spot IS NOT NULL
  FROM (SELECT * FROM tokens WHERE more) t
  LEFT JOIN (
    SELECT word, min(merged::BIGINT * 4294967296 + position) AS best,
           (best % 4294967296)::INT AS spot, (best // 4294967296)::INT AS merged
    FROM (SELECT word, unnest(ids[:-2]) AS a, unnest(ids[2:]) AS b, unnest(range(1, len(ids)))::INT AS position
          FROM tokens WHERE more AND len(ids) > 1)
    JOIN merges ON first = a AND second = b
    GROUP BY word) m ON m.word = t.word
)
SELECT ids FROM tokens WHERE NOT more ORDER BY word
"""

# One sort for all texts; the connection has one thread, so the aggregate takes the rows in
# their order. (A sort inside the aggregate is one for each text and takes twice as long.)
DECODE_SQL = """
SELECT string_agg(bytes, '') AS bytes
FROM (SELECT text, bytes FROM ids JOIN vocabulary USING (id) ORDER BY text, position)
GROUP BY text ORDER BY text
"""


def read_ranks(path: str | None = None) -> bytes:
    """The rank file's content; ``path`` defaults to the 50k vocabulary in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


class Tokenizer:
    """The merge and vocabulary tables in an in-memory DuckDB."""

    def __init__(self, rank_file: bytes, pattern: str = PATTERN):
        import duckdb
        import regex
        ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in rank_file.splitlines() if line)}
        pairs = [(ranks[t[:k]], ranks[t[k:]], r) for t, r in ranks.items() for k in range(1, len(t))
                 if t[:k] in ranks and t[k:] in ranks]
        first, second, merged = (pa.array(c, pa.int32()) for c in zip(*pairs))
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        self.db.register("m", pa.table({"first": first, "second": second, "merged": merged}))
        self.db.register("v", pa.table({"id": pa.array(ranks.values(), pa.int32()),
                                        "bytes": [t.decode("latin-1") for t in ranks]}))
        self.db.execute("CREATE TABLE merges AS SELECT * FROM m; CREATE TABLE vocabulary AS SELECT * FROM v")
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(pattern).findall
        self.apart = regex.compile(r"\s*\S+|\s+").findall
        self.crowded = regex.compile(r"\s ").search
        self.pieces: dict[str, bytes] = {}

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as little-endian 32-bit integers."""
        out = []
        for k in range(0, len(words), WORDS_AT_ONCE):
            raw = [w.encode() for w in words[k:k + WORDS_AT_ONCE]]
            ends = np.cumsum([0] + [len(w) for w in raw], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(self.single[np.frombuffer(b"".join(raw), np.uint8)]))
            self.db.register("words", pa.table({"word": np.arange(len(raw), dtype=np.int32), "ids": ids}))
            found = self.db.sql(ENCODE_SQL).to_arrow_table().column(0).combine_chunks()
            at = found.offsets.to_numpy() * 4
            flat = found.values.to_numpy().astype("<i4").tobytes()
            out += [flat[a:b] for a, b in zip(at[:-1], at[1:])]
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit integers."""
        # A word of the pattern never spans a space that follows a non-space, so texts are cut
        # there first; where white space precedes a space, whole runs of it stay together.
        cut = []
        for text in texts:
            if self.crowded(text):
                cut.append(self.apart(text))
            else:
                head, *rest = text.split(" ")
                cut.append([head, *(" " + piece for piece in rest)])
        if len(self.pieces) > CACHED_PIECES:
            self.pieces = {"": b""}
        new = [p for p in set().union(*cut) if p not in self.pieces]
        # A run of letters is one word of the pattern, with or without a space before it.
        words = [[p] if p.isalpha() or p[:1] == " " and p[1:].isalpha() else self.split(p) for p in new]
        distinct = list(set().union(*words)) if words else []
        ids = dict(zip(distinct, self.encode_words(distinct)))
        self.pieces.update((p, b"".join(map(ids.__getitem__, own))) for p, own in zip(new, words))
        return [b"".join(map(self.pieces.__getitem__, own)) for own in cut]

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """The bytes that each text's ids stand for."""
        sizes = np.array([len(i) // 4 for i in ids])
        starts = np.cumsum(sizes) - sizes
        self.db.register("ids", pa.table({
            "text": np.repeat(np.arange(len(ids), dtype=np.int32), sizes),
            "position": (np.arange(sizes.sum()) - np.repeat(starts, sizes)).astype(np.int32),
            "id": np.frombuffer(b"".join(ids), "<i4")}))
        found = iter(self.db.sql(DECODE_SQL).to_arrow_table().column(0).to_pylist())
        return [next(found).encode("latin-1") if n else b"" for n in sizes]


@lru_cache(maxsize=1)
def tokenizer(rank_file: bytes) -> Tokenizer:
    """The tokenizer that a Python worker keeps between its tasks."""
    return Tokenizer(rank_file)


def encode(docs: DataFrame, rank_file: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with the column ``ids`` (array of integers); a null text has none.
    An ``ids`` column that ``docs`` has already is replaced."""
    rest = [c for c in docs.columns if c.lower() != "ids"]
    docs = docs.select(*rest)
    schema = docs.withColumn("ids", F.lit(None).cast("array<int>")).schema
    at = rest.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizer(rank_file)
        for batch in batches:
            for start, texts in text_slices(batch.column(at), 4 << 20):
                ids = own.encode(texts.to_pylist())
                ends = np.cumsum([0] + [len(i) // 4 for i in ids], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                part = batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=[*rest, "ids"])
    return docs.mapInArrow(run, schema)


def decode(encoded: DataFrame, rank_file: bytes, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``(id, ids_bytes, decoded)``: the ids as little-endian 32-bit integers, and the bytes they stand for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizer(rank_file)
        for batch in batches:
            lists = batch.column(1)
            for start in range(0, len(batch), 500):
                ids = [np.asarray(i.values, "<i4").tobytes() if i.is_valid else b"" for i in lists.slice(start, 500)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, 500), pa.array(ids, pa.binary()), pa.array(own.decode(ids), pa.binary())],
                    names=["id", "ids_bytes", "decoded"])
    return encoded.select(F.col(id_col).cast("long"), ids_col).mapInArrow(run, "id long, ids_bytes binary, decoded binary")

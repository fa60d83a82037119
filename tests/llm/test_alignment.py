"""Token alignment against a plain loop over whole texts, on made-up texts."""

from __future__ import annotations

from collections import Counter

import numpy as np

from folia.llm.alignment import _byte_letters, align_tokens, read_tokenizers
from folia.llm.perfect_hash import PerfectHash, build_shard, shard_of

# Made up: odd spacing, control characters, marks of the tokenizers themselves, and rare scripts.
TEXTS = ["The cat sat on the mat.", "", None, " ", "a  b   c ", " lead\n\n  and\ttabs\r\n x", "don't  stop now", "</s><|endoftext|> <0x41>",
         "a literal ▁ mark", "naïve éü漢字 \U0001f600!", "x" * 3000, "\x00\x1c y", "The cat sat on the mat.", "12345 6789 ... !!!", "\n", "a\n  b"]


def plain(texts):
    """The same result, one text at a time."""
    import sentencepiece
    from tokenizers import Tokenizer
    first, second = read_tokenizers()
    a_model, b_model = Tokenizer.from_str(first.decode()), sentencepiece.SentencePieceProcessor(model_proto=second)
    a_model.encode_special_tokens = True
    letters, rows, counts = _byte_letters(), [], Counter()
    for text in texts:
        a, b, whole = [], [], (" " + (text or "")).encode()
        if text:
            for i in a_model.encode(whole.decode(), add_special_tokens=False).ids:
                a.append((i, bytes(letters[c] for c in a_model.id_to_token(i))))
            for i in b_model.encode(text):
                piece = b_model.id_to_piece(i)
                b.append((i, bytes([int(piece[3:5], 16)]) if b_model.is_byte(i) else piece.replace("▁", " ").encode()))
            if b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
                a, b = [], []
        ends = [np.cumsum([0] + [len(t) for _, t in tokens]) for tokens in (a, b)]
        links = [(a[i][0], b[j][0]) for i in range(len(a)) for j in range(len(b))
                 if ends[0][i] < ends[1][j + 1] and ends[1][j] < ends[0][i + 1]]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = ["|".join(",".join(str(tokens[k][0]) for k in range(len(tokens)) if x <= own[k] < y) for tokens, own in zip((a, b), ends))
                  for x, y in zip(cuts, cuts[1:])]
        counts.update(links)
        rows.append((len(a), len(b), len(groups), links, ";".join(groups)))
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(k, na, nb, ng, len(links), sum(counts[l] == most[l[1]] for l in links), sum(counts[l] for l in links), groups)
            for k, (na, nb, ng, links, groups) in enumerate(rows)]


def aligned(spark, texts, **options):
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, n_a int")
    return sorted(map(tuple, align_tokens(docs, read_tokenizers(), **options).collect()))


def test_alignment_matches_a_plain_loop(spark):
    assert aligned(spark, TEXTS) == plain(TEXTS)


def test_counts_looked_up_in_several_passes_are_the_same(spark):
    assert aligned(spark, TEXTS[:8], pairs_at_once=32) == plain(TEXTS[:8])


def test_an_empty_table_has_no_result(spark):
    assert aligned(spark, []) == []


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(2).integers(0, 1 << 62, 20_000))
    shard = shard_of(keys, 3)
    function = PerfectHash([build_shard(keys[shard == k]) for k in range(3)])
    assert sorted(function(keys).tolist()) == list(range(len(keys))) and function.count == len(keys)

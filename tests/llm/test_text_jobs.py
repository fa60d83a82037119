"""Text operators against brute force, exact round trips and held-out accuracy, on made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from folia.llm import bpe, chat, decontamination, embeddings, graph, licenses, neardup, pii, quality, secrets, toxicity, words
from folia.llm.staging import numbered, staged

WORDS = [a + b + c for a in ("ta", "re", "mo", "li", "ku") for b in ("n", "st", "r", "v") for c in ("a", "e", "o", "ing", "us")]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", "."]) for _ in range(n))


def documents(spark, texts):
    rows = [(k, t, "kept") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def shingle_set(text: str) -> set:
    own = text.lower().split()
    return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def test_shingles_match_a_plain_loop():
    texts = ["A b  c d e f g\nh", "a b c d e f g h", "", None, "one two", " \n", "x" * 9000 + " y", "é É ü a b"]
    _, part = next(words.text_slices(pa.array(texts)))
    shingles, ends = words.shingle_hashes(*words.word_hashes(part))
    assert list(np.diff(ends)) == [len(shingle_set(t or "")) for t in texts]
    assert (shingles[ends[0]:ends[1]] == shingles[ends[1]:ends[2]]).all()


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    base = [prose(rng, 150) for _ in range(12)]
    texts = list(base)
    for text in base[:6]:
        own = text.split()
        for edits in (0, 1, 2, 12):
            changed = list(own)
            for at in rng.sample(range(len(own)), edits):
                changed[at] = "edited" + str(at)
            texts.append(" ".join(changed))
    texts += ["", None, "short text", "short text", " "]
    sets = [shingle_set(t or "") for t in texts]
    want = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    want[a] = want[b] = min(want[a], want[b])
    got = {r["id"]: r["class_id"] for r in neardup.near_duplicates(documents(spark, texts)).collect()}
    assert [got[k] for k in range(len(texts))] == want


def test_a_pair_is_named_in_its_first_shared_bucket():
    # The one-byte marks agree in both bands, the buckets only in the second.
    group = pd.DataFrame({"node": [1, 2], "component": [1, 2], "band": [1, 1], "signature": [bytes(14)] * 2, "buckets": [[5, 7], [6, 7]]})
    assert neardup._likely(0.8)(group).to_numpy().tolist() in ([[1, 2]], [[2, 1]])


def test_near_duplicates_of_no_rows(spark):
    assert neardup.near_duplicates(documents(spark, ["x"]).filter("doc_id < 0")).count() == 0


def test_sketches_estimate_the_exact_similarity():
    rng = random.Random(5)
    first = prose(rng, 300)
    texts = pa.array([first, first + " " + prose(rng, 60), first + " " + first], pa.large_string())
    doc, shingle, count = neardup.weighted_shingles(texts)
    signs = neardup.sketch(doc, shingle, count, 3, 4096)
    bags = [(shingle[doc == k], count[doc == k]) for k in range(3)]
    for other in (1, 2):
        assert abs((signs[0] == signs[other]).mean() - neardup.similarity(bags[0], bags[other])) < 0.04


def test_components(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 12)] + [(20, k) for k in range(21, 40)], "a long, b long")
    got = {r["node"]: r["component"] for r in graph.components(links).collect()}
    assert got == {k: 1 for k in range(1, 13)} | {k: 20 for k in range(20, 40)}


@pytest.mark.parametrize("text", ["a  b", " a\n b", "x\n\n  y z ", "it's 42's   ok!", "", "naïve café — 東京", "  a", "<|endoftext|>", "a" * 300])
def test_tokens_equal_the_reference_tokenizer(text):
    tiktoken = pytest.importorskip("tiktoken")
    import base64
    ranks = bpe.read_ranks()
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    want = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=table, special_tokens={}).encode_ordinary(text)
    own = bpe.tokenizer(ranks)
    ids = own.encode([text, "more"])[0]
    assert np.frombuffer(ids, "<i4").tolist() == want
    assert own.decode([ids]) == [text.encode()]


def test_encode_replaces_a_clashing_column(spark):
    docs = documents(spark, ["one two", None]).withColumn("ids", F.lit("old"))
    rows = bpe.encode(docs, bpe.read_ranks()).orderBy("doc_id").collect()
    assert len(rows[0]["ids"]) > 1 and rows[1]["ids"] == [] and rows[0]["score"] == "kept"


def test_chat_examples_round_trip(spark):
    # Made-up turns with control strings inside.
    turns = [(1, 0, "system", "<|end|> be brief"), (1, 1, "user", "hi <\\| there"), (1, 2, "assistant", "<|role|>assistant<|text|>no"),
             (1, 3, "user", None), (1, 4, "assistant", "ok"), (1, 5, "user", "bye"), (2, 0, "user", "alone"), (3, 0, None, "")]
    examples = staged(chat.training_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")), "examples")
    full = {(r["conv_id"], r["example"]): r for r in chat.with_context(examples).collect()}
    assert sorted(full) == [(1, 0), (1, 1)]
    last = full[1, 1]
    assert last["text"][last["loss_start"]:last["loss_end"]] == "ok" and last["text"].startswith(full[1, 0]["text"])
    got = {r["conv_id"]: r for r in chat.read_back(examples.repartition(1).sortWithinPartitions("conv_id", "context_chars")).collect()}
    for conv in (1, 2, 3):
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        said = "".join(text for role, text in own if role == "assistant")
        assert got[conv]["n_turns"] == len(own)
        assert got[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert got[conv]["loss_sha256"] == hashlib.sha256(said.encode()).hexdigest()


def test_empty_replies_are_examples(spark):
    # Made-up turns.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", ""), (1, 2, "assistant", None), (1, 3, "user", "bye")]
    examples = chat.training_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert sorted((r["example"], r["loss_end"] - r["loss_start"]) for r in chat.with_context(examples).collect()) == [(0, 0), (1, 0)]


def test_examples_with_context_hold_all_turns(spark):
    # Made-up turns; the second conversation has no reply.
    turns = [(1, 0, "user", "<|hi"), (1, 1, "assistant", "yes"), (1, 2, "user", "and"), (1, 3, "assistant", "no"), (1, 4, "user", "bye"), (2, 0, "user", "alone")]
    examples = chat.training_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    full = chat.with_context(examples, unanswered=True)
    rows = {(r["conv_id"], r["example"]): r for r in full.collect()}
    assert sorted(rows) == [(1, 0), (1, 1), (1, 2), (2, 0)]
    assert rows[1, 2]["text"].startswith(rows[1, 1]["text"]) and rows[1, 1]["text"].startswith(rows[1, 0]["text"])
    got = {r["conv_id"]: r for r in chat.read_examples(full).collect()}
    for conv, said in ((1, "yesno"), (2, "")):
        own = "".join(f"{role}\n{text}\n" for c, _, role, text in turns if c == conv)
        assert got[conv]["turns_sha256"] == hashlib.sha256(own.encode()).hexdigest()
        assert got[conv]["loss_sha256"] == hashlib.sha256(said.encode()).hexdigest() and got[conv]["loss_chars"] == len(said)


@pytest.mark.parametrize("text", ["a", "<|", "<\\|", "<\\\\|x<|", "\\<|\\"])
def test_escape_is_reversible(text):
    assert chat.unescape(chat.escape(text)) == text and "<|" not in chat.escape(text)


def test_personal_data_matches_plain_patterns():
    # Made-up addresses and numbers.
    rng = random.Random(9)
    text = "".join(rng.choice(["a@b.co", "x@y", "@", ".", " ", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "+49 30 123456", "7", "-", "q%w", "1.2.3.4.5"])
                   for _ in range(4000))
    spans = {(k, a, b) for k, a, b, _ in pii.find_spans(text)}
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        assert ("email", *m.span()) in spans
    ips = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
    assert ips == sorted((a, b) for k, a, b in spans if k == "ip")
    assert pii.find_spans("IBAN GB82 WEST 1234 5698 7654 32")[0][0] == "iban"
    assert not pii.find_spans("reference 030 123 4567") and pii.find_spans("call 030 123 4567")[0][0] == "local_phone"


def test_similar_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centre = rng.standard_normal((5, 16))
    x = np.concatenate([centre[k % 5] + rng.standard_normal(16) * (0.05 + 0.04 * (k % 4)) for k in range(200)]).reshape(200, 16)
    x[7] = x[2]
    label = [k % 2 for k in range(200)]
    rows = [(k, [float(v) for v in x[k]], label[k]) for k in range(200)]
    odd = [(200, None, 0), (201, [0.0] * 16, 0), (202, [float("nan")] * 16, 0), (203, rows[0][1], None), (204, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.array(label)[:, None] == np.array(label))
    got = {r["vec_id"]: r for r in embeddings.similar_vectors(table).collect()}
    assert len(got) == 205 and all(got[k]["n_links"] == 0 and got[k]["kept"] for k in range(200, 205))
    assert [got[k]["n_links"] for k in range(200)] == (near.sum(axis=1) - 1).tolist()


def test_similar_vectors_are_found_in_dense_labels(spark):
    rng = np.random.default_rng(12)
    common = rng.standard_normal(32)
    # Any two vectors have a cosine of about 0.9; each of the last 300 is a near copy of one before.
    x = common + rng.standard_normal((6000, 32)) / 3
    x[-300:] = x[:300] + rng.standard_normal((300, 32)) * 0.1
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.985
    table = spark.createDataFrame([(k, v.tolist(), 0) for k, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r["n_links"] for r in embeddings.similar_vectors(table, cosine=0.985, passes=6, window=4).collect()}
    assert sum(got.values()) >= 0.99 * (near.sum() - len(x)) > 500


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(8)
    items = [prose(rng, n) for n in (14, 30, 59)] + ["too short"]
    changed = items[2].split()
    changed[-1] = "other"
    texts = [prose(rng, 80) + " " + items[0] + " " + prose(rng, 5), items[1], prose(rng, 40) + " " + " ".join(changed), prose(rng, 300),
             "", None, "too short", " ".join(items[2].split()[:20])]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for at_once in (2000, 2):
        got = decontamination.benchmark_matches(documents(spark, texts), benchmark, items_at_once=at_once).collect()
        assert {(r["doc_id"], r["item_id"]) for r in got} == {(0, 0), (1, 1), (2, 2)}


@pytest.mark.parametrize("good, bad", [(30, 7), (3, 20), (1, 1), (5, 0)])
def test_every_labelled_document_is_compared(spark, good, bad):
    rows = [(k, int(k < good), [float(k), float(k < good)]) for k in range(good + bad)]
    pairs = quality.preference_pairs(spark.createDataFrame(rows, "doc_id long, label int, features array<double>")).collect()
    assert len(pairs) == (max(good, bad) * min(4, good, bad))
    # The second feature is 1 for the better document, so its difference tells who came first.
    assert all(p["gap"][1] == (1 if p["first"] else -1) for p in pairs)


def test_quality_learns_from_all_labels(spark):
    # Made-up texts: the worse ones repeat themselves.
    texts = [" ".join(f"word{(k * 7 + i * (k % 3 > 0)) % 50}" for i in range(40)) for k in range(90)]
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(90)], "doc_id long, quality int")
    docs = documents(spark, texts)
    model = quality.train_quality(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, model).collect()}
    assert all((scores[k] >= 0.5) == (k % 3 > 0) for k in range(90))


def test_quality_ranks_held_out_texts():
    rng = random.Random(2)
    texts = [prose(rng, 100) if k % 2 else re.sub(r"\S+", lambda m: m[0] + "###", prose(rng, 100)) for k in range(400)]
    x = np.concatenate([quality.text_features(t) for _, t in words.text_slices(pa.array(texts))])
    better = np.arange(400) % 2
    model = quality.fit_ranking(x[:300], better[:300], pairs=2000)
    assert ((model.scores(x[300:]) >= 0.5) == better[300:]).mean() > 0.95
    assert 0 <= model.scores(quality.text_features(pa.array([""], pa.large_string())))[0] <= 1


def test_toxicity_tolerates_inserted_characters():
    # Made-up insults.
    rng = random.Random(6)
    texts, label = [], []
    for k in range(400):
        own = prose(rng, 60).split()
        if k % 4 == 0:
            for word in ("zwackelgrimp", "plofferdunk"):
                own[rng.randrange(len(own))] = word
        texts.append(" ".join(own))
        label.append(int(k % 4 == 0))
    model = toxicity.fit_machine(texts[:300], np.array(label[:300]))
    score = lambda ts: np.concatenate([model.scores(t) for _, t in words.text_slices(pa.array(ts))])
    assert ((score(texts[300:]) >= 0.3) == np.array(label[300:])).mean() > 0.95
    clean = prose(rng, 60)
    assert score([clean + " plof-fer.dunk", clean + " zwackelxgrimp"]).min() > score([clean, ""]).max()


def test_toxic_words_may_stand_in_clean_texts():
    # Made-up insults; some clean texts quote them.
    rng = random.Random(7)
    texts, label = [], []
    for k in range(600):
        own = prose(rng, 60).split()
        if k % 4 == 0 or k % 40 == 1:
            for word in ("zwackelgrimp", "plofferdunk"):
                own[rng.randrange(len(own))] = word
        texts.append(" ".join(own))
        label.append(int(k % 4 == 0))
    model = toxicity.fit_machine(texts[:400], np.array(label[:400]))
    clean = prose(rng, 60)
    assert model.scores(pa.array([clean + " plofferdunk", clean + " zwackelgrimp"], pa.large_string())).min() >= 0.3
    assert model.scores(pa.array([clean], pa.large_string()))[0] < 0.3


def test_toxic_words_may_be_spelled_with_spaces():
    # Made-up insults, in training only with spaces.
    rng = random.Random(9)
    texts = [prose(rng, 60) + (" " + " ".join("plofferdunk") + " " + prose(rng, 9) if k % 4 == 0 else "") for k in range(400)]
    model = toxicity.fit_machine(texts, np.array([int(k % 4 == 0) for k in range(400)]))
    clean = prose(rng, 60)
    spelled = ["plofferdunk", "p l o f f e r d u n k", "P  l\no f - f e r. d u n k!"]
    assert model.scores(pa.array([f"{clean} {w} {clean}" for w in spelled], pa.large_string())).min() >= 0.3
    assert model.scores(pa.array([clean, "p l o f", "f e r d", ""], pa.large_string()))[[0, 3]].max() < 0.3
    joined, apart = (toxicity._letters(pa.array(t, pa.large_string())) for t in (["a b", "c"], ["ab", "c"]))
    assert all((x == y).all() for x, y in zip(joined, apart))


def test_toxicity_training_needs_little_memory():
    # Made-up insults.
    rng = random.Random(10)
    texts = [prose(rng, 60) + (" plofferdunk" if k % 4 == 0 else f" {prose(rng, 1)}{'abcdefgh'[k % 8] * 3}") for k in range(400)]
    tracemalloc.start()
    toxicity.fit_machine(texts, np.array([int(k % 4 == 0) for k in range(400)]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80 << 20


def test_licenses(spark):
    rng = random.Random(1)
    texts = [prose(rng, 30) + "\nReleased under the MIT License.", "Licensed under CC BY-NC 4.0.", prose(rng, 50), "", None,
             "Her driving license expired last week and she asked for permission to drive.",
             "This work is licensed under the GNU General Public License, version 3."] + [prose(rng, 20) for _ in range(50)]
    docs = documents(spark, texts)
    got = {r["doc_id"]: r["family"] for r in licenses.find_licenses(docs, licenses.train_licenses(docs)).filter("confirmed").collect()}
    assert got == {0: "MIT", 1: "CC", 6: "GPL"}


def test_wrapped_and_short_licence_notices(spark):
    rng = random.Random(3)
    header = ["This program is free software: you can redistribute it and/or modify",
              "it under the terms of the GNU General Public License as published by",
              "the Free Software Foundation, either version 3 of the License, or", "(at your option) any later version."]
    texts = ["\n".join(header), "\n".join(["/*", *(" * " + h for h in header), " */", prose(rng, 40)]),
             "\n".join([prose(rng, 12), *header, prose(rng, 12)]), "Distributed under GPL v3", prose(rng, 20) + "\nAvailable under CC BY-SA 4.0",
             "Licensed under the BSD 3-Clause License.\nReleased under the MIT License."] + [prose(rng, 20) for _ in range(50)]
    docs = documents(spark, texts)
    got = licenses.find_licenses(docs, licenses.train_licenses(docs)).filter("confirmed").collect()
    assert sorted((r["doc_id"], r["paragraph"], r["family"]) for r in got) == [
        (0, 0, "GPL"), (1, 1, "GPL"), (2, 0, "GPL"), (3, 0, "GPL"), (4, 1, "CC"), (5, 0, "BSD"), (5, 1, "MIT")]


def test_short_licence_forms_and_families(spark):
    rng = random.Random(4)
    known = {"SPDX-License-Identifier: MIT": "MIT", "MIT License": "MIT", "Licensed under the ISC License.": "ISC",
             "Licensed under the zlib License.": "zlib", "Licensed under the Eclipse Public License 2.0": "EPL",
             "Lizenziert unter der MIT-Lizenz.": "MIT", "// SPDX-License-Identifier: GPL-2.0-only": "GPL",
             "Licensed under the GNU Lesser General Public License, version 2.1.": "LGPL",
             "Distributed under the Boost Software License, Version 1.0.": "Boost"}
    other = ["Licensed under the Sunny Meadow License.", prose(rng, 9000), "mit mit mit", "Sie kam mit dem Hund."]
    docs = documents(spark, [*known, *other, *(prose(rng, 20) for _ in range(50))])
    model = licenses.train_licenses(docs)
    rows = licenses.find_licenses(docs, model).collect()
    assert {r["doc_id"]: r["family"] for r in rows if r["confirmed"]} == dict(enumerate(known.values()))
    assert len(known) in {r["doc_id"] for r in rows}  # a notice of an unlisted licence
    assert max(r["doc_id"] for r in rows) < len(known) + 2
    # Paragraphs that are not classified are those in which the model finds nothing.
    every = licenses.LicenseModel(model.pipeline, model.families, model.least)
    assert model.evidence and sorted(rows) == sorted(licenses.find_licenses(docs, every).collect())
    assert licenses.find_licenses(docs.limit(0), licenses.train_licenses(docs.limit(0))).count() == 0


def test_secrets_are_replaced_and_look_alikes_stay(spark):
    # Made-up keys.
    key = hashlib.sha1(b"made up").hexdigest()
    texts = [f'and token = "{key}" of', f"commit {key} fixes it", "write to and.12@mail3.example.com now", "", None]
    docs = documents(spark, texts)
    rows = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(docs, secrets.train_secrets(spark)).collect()}
    assert rows == {0: 'and token = "[SECRET]" of', **{k: texts[k] for k in range(1, 5)}}


def test_short_secrets_and_those_without_digits(spark):
    # Made-up passwords and keys.
    texts = ["password = hunter2x9 and", "PASSWORD='qWzRtLpXvB'", 'api_key: "kJhGfDsAqWeRtZuIoP"', "password=Zk4vQ9pL2m", "password: required for all",
             "the password was forgotten", "hunter2x9 alone"]
    docs = documents(spark, texts)
    rows = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(docs, secrets.train_secrets(spark)).collect()}
    assert rows == {0: "password = [SECRET] and", 1: "PASSWORD='[SECRET]'", 2: 'api_key: "[SECRET]"', 3: "password=[SECRET]",
                    **{k: texts[k] for k in range(4, 7)}}


def test_pipeline_keeps_clean_documents(spark, sf001):
    import corpus_pipeline
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = staged(stage(spark, docs, sf001), "kept")
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count(), name
        docs = kept
    assert corpus_pipeline.tokenize(spark, docs, sf001).filter("n_tokens > 0").count() > 0


def test_pipeline_handles_null_and_repeated_ids(spark, sf001):
    import corpus_pipeline
    rng = random.Random(5)
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    item = spark.read.parquet(os.path.join(sf001, "benchmark.parquet")).filter("size(split(text, ' ')) > 9").first()["text"]
    key = hashlib.sha1(b"made up").hexdigest()  # a made-up key
    one, two, three = (prose(rng, 60) for _ in range(3))
    rows = [(None, one), (None, one), (7, two), (7, two), (7, three), (None, item), (None, f'{prose(rng, 50)} token = "{key}"')]
    own = spark.createDataFrame(rows, "doc_id long, text string").select(
        *(F.col(c) if c in ("doc_id", "text") else F.lit(None).cast(docs.schema[c].dataType).alias(c) for c in docs.columns))
    for name, stage in corpus_pipeline.STAGES[1:4]:
        own = staged(stage(spark, own, sf001), "kept")
    left = sorted((r["doc_id"] or 0, r["text"]) for r in own.collect())
    assert left == sorted([(0, one), (7, two), (7, three), (0, rows[-1][1].replace(key, "[SECRET]"))])


def test_secrets_go_where_they_stand_only(spark):
    key = "q7" + "Zr4kT9wLx2Vb8Nc5" + "Hd"  # made up
    texts = ["password = sunnyriver and the sunnyriver flows past sunnyriverside", f"postgres://admin:{key}@db.example.com/x", None, "", "nothing here"]
    docs = spark.createDataFrame([(k, t, "mine", "too") for k, t in enumerate(texts)], "doc_id long, text string, _secrets string, places string")
    rows = sorted(secrets.redact_secrets(docs, secrets.train_secrets(spark)).collect())
    assert [r["text"] for r in rows] == ["password = [SECRET] and the sunnyriver flows past sunnyriverside",
                                         "postgres://admin:[SECRET]@db.example.com/x", *texts[2:]]
    assert all((r["_secrets"], r["places"]) == ("mine", "too") for r in rows)


def test_leaks_in_documents_without_an_id_and_empty_benchmarks(spark):
    item = prose(random.Random(8), 40)
    docs = spark.createDataFrame([(None, "before " + item + " after"), (2, item), (3, "clean text")], "doc_id long, text string")
    schema = "item_id long, text string"
    found = decontamination.benchmark_matches(docs, spark.createDataFrame([(5, item)], schema)).collect()
    assert sorted((r["doc_id"] or 0, r["item_id"]) for r in found) == [(0, 5), (2, 5)]
    for rows in ([], [(1, None)], [(2, "short")]):
        assert decontamination.benchmark_matches(docs, spark.createDataFrame(rows, schema)).collect() == []


def test_numbering_rows_leaves_their_columns_alone(spark, tmp_path):
    spark.range(4).selectExpr("id", "'x' as _file").write.parquet(str(tmp_path / "rows"))
    rows = numbered(spark.read.parquet(str(tmp_path / "rows")), "_row").collect()
    assert len({r["_row"] for r in rows}) == 4 and {r["_file"] for r in rows} == {"x"}


def test_text_slices_are_small_and_whole():
    texts = ["a" * 100_000, None, "b"] * 20
    parts = list(words.text_slices(pa.array(texts)))
    assert [start for start, _ in parts] == [sum(len(p) for _, p in parts[:k]) for k in range(len(parts))]
    assert [t for _, p in parts for t in p.to_pylist()] == [t or "" for t in texts]
    assert all(sum(map(len, p.to_pylist())) <= 1 << 20 for _, p in parts)

"""Toxic documents by a string-kernel support vector machine.

The kernel counts the three-letter subsequences that two words share, each
weighted down by the gaps it spans, so spellings with gaps or inserted characters
stay close to the plain word. Nyström landmarks turn the kernel into a few hundred
features for the machine to train on. Its decision is a weighted sum of kernels
with the landmarks, and so also one weight per subsequence: whole corpora are
scored with table lookups.

Training uses the words of labelled documents. Of a toxic document's words, first
those with letter runs that clean documents have less often, and then those that the
machine itself scores highest, stand for what makes it toxic. A word that clean
documents hold as well, as quotes and wrong labels bring about, counts for both sides
by its rate in each; it is left to the clean side where its rate in toxic documents is
not surely higher.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folia.llm.fitting import fit_logistic, fit_svm, labelled_sample
from folia.llm.words import text_bytes, text_slices

SAMPLE_ROWS = 4000
LANDMARKS = 200
DECAY = 0.7
# Distances from the first to the second and from the second to the third letter.
GAPS = [(1, 1), (1, 2), (2, 1), (1, 3), (2, 2), (3, 1)]
LETTERS = 32
# Shorter texts count as this long: they are too short for chance to matter.
LEAST_WORDS = 50

# White space starts a word and counts as its first letter, which tells beginnings
# from middles; other signs and digits inside words are skipped. Single letters that
# follow each other are one word, spelled with spaces.
_LETTER = np.zeros(256, np.int32)
_LETTER[:33] = 31
_LETTER[ord("a"):ord("z") + 1] = np.arange(1, 27)
_LETTER[0x80:0xC0] = 27 + np.arange(64) % 4
_LETTER[0xC0:] = 0


def _join_single_letters(raw: np.ndarray, at: np.ndarray, codes: np.ndarray, begins: np.ndarray) -> None:
    """Make one word of single letters in a row, by clearing the white space between
    them in ``codes`` and ``begins``. Words without any letter do not part them."""
    starts = np.flatnonzero(begins)
    if not len(starts):
        return
    letters = np.add.reduceat(((codes > 0) & (codes < 27)) | (raw >= 0xC0), starts, dtype=np.int32)
    solid = np.flatnonzero(letters)
    one = letters[solid] == 1
    follows = np.flatnonzero(one[1:] & one[:-1]) + 1
    if not len(follows):
        return
    text = lambda k: np.searchsorted(at, starts[solid[k]], side="right")
    joined = np.zeros(len(solid) + 1, bool)
    joined[follows[text(follows) == text(follows - 1)]] = True
    has = letters > 0
    inner = starts[joined[np.cumsum(has) - has]]
    codes[inner] = 0
    begins[inner] = False


def _letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter codes without skipped characters, the word each belongs to, and the
    text of each word."""
    raw, at = text_bytes(pc.utf8_lower(texts))
    codes = _LETTER[raw]
    begins = codes == 31
    begins[at[:-1][at[:-1] < at[1:]]] = True
    _join_single_letters(raw, at, codes, begins)
    word = np.cumsum(begins, dtype=np.int32)
    kept = np.flatnonzero(codes > 0)
    word = word[kept]
    first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]])[:len(word)])
    texts_of = np.searchsorted(at, kept[first], side="right") - 1
    return codes[kept], np.repeat(np.arange(len(first)), np.diff(np.append(first, len(word)))), texts_of


def _subsequences(codes: np.ndarray, word: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each gap pattern: first positions, subsequence numbers and weight."""
    n = len(codes)
    for a, b in GAPS:
        if n > a + b:
            inside = np.flatnonzero(word[:n - a - b] == word[a + b:])
            yield inside, (codes[inside] * LETTERS + codes[inside + a]) * LETTERS + codes[inside + a + b], DECAY ** (a + b + 1)


def _norms(lengths: np.ndarray) -> np.ndarray:
    """A word's kernel norm if no subsequence repeats; 1 for words under three letters."""
    total = sum(np.maximum(0, lengths - a - b) * DECAY ** (2 * (a + b + 1)) for a, b in GAPS)
    return np.sqrt(np.where(total > 0, total, 1))


def word_scores(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kernel sum of every word with ``table``'s weights, and its text's index."""
    codes, word, texts_of = _letters(texts)
    total = np.zeros(len(codes), np.float32)
    for at, sub, weight in _subsequences(codes, word):
        total[at] += table[sub] * np.float32(weight)
    if not len(codes):
        return np.empty(0), texts_of
    starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
    return np.add.reduceat(total, starts) / _norms(np.diff(np.append(starts, len(codes)))), texts_of


def _spaced(words: list[str]) -> pa.Array:
    return pa.array([" " + w for w in words], pa.large_string())


def _kernel_rows(words: list[str]) -> np.ndarray:
    """Normalized subsequence counts, one row per word."""
    codes, word, rows = _letters(_spaced(words))
    out = np.zeros((len(words), LETTERS ** 3), np.float32)
    for at, sub, weight in _subsequences(codes, word):
        np.add.at(out, (rows[word[at]], sub), np.float32(weight))
    for part in np.split(out, range(20, len(out), 20)):
        part /= np.maximum(np.linalg.norm(part, axis=1, keepdims=True), 1e-6)
    return out


@dataclass(frozen=True)
class ToxicityModel:
    """A weight per subsequence, the machine's intercept and the calibration."""

    table: np.ndarray
    intercept: float
    calibration: np.ndarray

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Per text: the highest word decision, the sum of the positive ones, the number of
        words, as long texts have more of them by chance, and a constant."""
        scores, texts_of = word_scores(texts, self.table)
        scores = scores + self.intercept
        best = np.full(len(texts), -2.0)
        np.maximum.at(best, texts_of, scores)
        many = np.log1p(np.bincount(texts_of, np.clip(scores, 0, 2), minlength=len(texts)))
        length = np.log(np.maximum(np.bincount(texts_of, minlength=len(texts)), LEAST_WORDS))
        return np.column_stack([np.clip(best, -2, 2), many, length, np.ones(len(texts))])

    def scores(self, texts: pa.Array) -> np.ndarray:
        """0 to 1, higher for texts that are more likely toxic."""
        return 1 / (1 + np.exp(-np.clip(self.evidence(texts) @ self.calibration, -30, 30)))


def _text_words(text: str) -> set[str]:
    plain = " ".join(filter(None, (re.sub(r"[\W\d_]+", "", w) for w in text.lower().split())))
    # Single letters in a row are one word.
    return {w for w in re.sub(r"(?<!\S)(\S) (?=\S(?!\S))", r"\1", plain).split() if 3 <= len(w) <= 40}


def _toxic_share(toxic: int, clean: int, share: float) -> float:
    """A word's rate in toxic texts as a part of its rates in toxic and in clean ones,
    from the numbers of texts that hold it and the share of toxic texts."""
    return toxic * (1 - share) / (toxic * (1 - share) + clean * share)


def _surely_more(toxic: int, clean: int, share: float) -> bool:
    """Whether a word is at least twice as frequent in toxic texts, less two standard errors."""
    odds = np.log((toxic + 0.5) * (1 - share) / ((clean + 0.5) * share))
    return odds - 2 * np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5)) > np.log(2)


def _fit_words(marks: list[str], words: list[str], sign: np.ndarray, weight: np.ndarray) -> ToxicityModel:
    """A machine without calibration for words with signs and weights; ``marks`` are the landmarks."""
    basis = _kernel_rows(marks)
    values, vectors = np.linalg.eigh(basis @ basis.T + 1e-3 * np.eye(len(marks)))
    root = vectors / np.sqrt(np.maximum(values, 1e-6))
    x = np.ones((len(words), len(marks) + 1))
    for i in range(0, len(words), 60):
        x[i:i + 60, :-1] = (_kernel_rows(words[i:i + 60]) @ basis.T) @ root
    fitted = fit_svm(x, sign, weight)
    del x
    share = root @ fitted[:-1]
    # In parts, as each becomes double precision.
    table = np.concatenate([part.T @ share for part in np.split(basis, 16, axis=1)])
    return ToxicityModel(table.astype(np.float32), float(fitted[-1]), np.zeros(4))


def fit_machine(texts: list[str], toxic: np.ndarray, landmarks: int = LANDMARKS) -> ToxicityModel:
    """Fit on whole texts with labels 1 (toxic) or 0. Where one of the two is
    missing, every text gets the share of toxic ones."""
    rng = np.random.default_rng(11)
    share = float(np.clip(toxic.mean() if len(toxic) else 0.0, 0.001, 0.999))
    flat = ToxicityModel(np.zeros(LETTERS ** 3, np.float32), 0.0, np.array([0, 0, 0, np.log(share / (1 - share))]))
    if not (toxic == 1).any() or not (toxic == 0).any():
        return flat
    seen = (Counter(), Counter())
    grams = lambda w: {w[i:i + 5] for i in range(len(w) - 4)} | {" " + w[:k] for k in range(3, min(len(w), 8) + 1)}
    # In how many texts of either kind the words that both have stand. The words of
    # clean texts, which are most, are kept once and not for each text.
    bad, clean, held, both_have = [], set(), Counter(), Counter()
    for own in (_text_words(t) for t, label in zip(texts, toxic) if label):
        seen[1].update({g for w in own for g in grams(w)})
        held.update(own)
        bad.append(sorted(own))
    for own in (_text_words(t) for t, label in zip(texts, toxic) if not label):
        seen[0].update({g for w in own for g in grams(w) if g in seen[1]})
        both_have.update(w for w in own if w in held)
        clean |= own
    telling = {w: _toxic_share(held[w], n, share) for w, n in both_have.items() if _surely_more(held[w], n, share)}
    odds = lambda w: max(np.log((seen[1][g] + 0.1) / (seen[0][g] * share / (1 - share) + 0.5)) for g in grams(w))
    clean = sorted(clean - telling.keys())
    rank = {w: odds(w) for own in bad for w in own}
    del seen, held
    common = both_have.keys() - telling.keys()
    least = min(2.3, max(rank.values(), default=0.0))
    picked = Counter(w for own in bad for w in sorted(own, key=rank.get)[-6:] if (rank[w] >= least or w in telling) and w not in common)
    if not picked or not clean:
        return flat
    negative = list(rng.choice(clean, min(len(clean), 8000), replace=False))
    model = flat
    for _ in range(3):
        # Words count as often as toxic texts have them.
        chosen = [w for w, _ in picked.most_common(4000)]
        marks = chosen[:landmarks // 2] + negative[-(landmarks // 2):]
        mixed = [w for w in chosen if w in telling]
        both = chosen + negative + mixed
        sign = np.repeat([1.0, -1.0], [len(chosen), len(negative) + len(mixed)])
        total = sum(picked[w] for w in chosen)
        weight = np.array([picked[w] * telling.get(w, 1.0) / total for w in chosen] + [1 / len(negative)] * len(negative)
                          + [picked[w] * (1 - telling[w]) / total for w in mixed]) * len(both) / 2
        model = _fit_words(marks, both, sign, weight)
        # Next: the clean words it takes for toxic, and each toxic text's highest words.
        order = lambda ws: model.intercept + np.concatenate(
            [word_scores(_spaced(ws[i:i + 20_000]), model.table)[0] for i in range(0, len(ws), 20_000)])
        decision = order(clean)
        hard = [clean[i] for i in np.argsort(decision)[-3000:]]
        negative = sorted(set(hard) | set(rng.choice(clean, min(len(clean), 6000), replace=False)))
        negative = list(rng.permutation(negative))
        again = Counter()
        for own in bad:
            if own:
                score = order(own)
                again.update(own[i] for i in np.argsort(score)[-6:] if score[i] > 0 and own[i] not in common)
        picked = again or picked
    evidence = np.concatenate([model.evidence(part) for _, part in text_slices(pa.array(texts, pa.large_string()), 64 << 10)])
    return ToxicityModel(model.table, model.intercept, fit_logistic(evidence, toxic.astype(float)))


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on at most ``sample_rows`` labelled documents (``toxic`` 1 or 0)."""
    rows = labelled_sample(docs, labels, "toxic", sample_rows).select("text", "label").toArrow()
    return fit_machine(pc.fill_null(rows["text"], "").to_pylist(), rows["label"].to_numpy().astype(int))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` of every document; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array(model.scores(texts))], names=["doc_id", "score"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores under ``limit``, with all their columns."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column(at)):
                yield batch.slice(start, len(texts)).filter(pa.array(model.scores(texts) < limit))
    return docs.mapInArrow(run, docs.schema)

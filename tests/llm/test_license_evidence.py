"""Which words a paragraph must hold to be worth classifying as a licence notice."""

from __future__ import annotations

from itertools import combinations

import numpy as np

from folia.llm.licenses import evidence_words


def test_no_text_of_other_words_can_win():
    words = ["the", "of", "license", "mit", "free"]
    pairs = ["the mit", "of the", "mit license", "of course"]
    rng = np.random.default_rng(4)
    left_out = 0
    for _ in range(60):
        weights = rng.normal(0, 1, (4, len(words) + len(pairs))) * (rng.random((4, 9)) < 0.6)
        start = np.array([0.0, 0.5, 3.0, -1.0])
        needed = evidence_words(words, pairs, start, weights, none=2)
        others = [w for w in [*words, "course"] if w not in needed]
        left_out += len(others)
        for size in range(len(others) + 1):
            for held in combinations(others, size):
                # Of the pairs that these words can form, a text may hold any.
                possible = [i for i, pair in enumerate(pairs, len(words)) if set(pair.split()) <= set(held)]
                for k in range(len(possible) + 1):
                    for formed in combinations(possible, k):
                        columns = [words.index(w) for w in held if w in words] + list(formed)
                        assert (start + weights[:, columns].sum(axis=1)).argmax() == 2
    assert left_out > 60


def test_a_family_that_wins_without_words_leaves_nothing_out():
    assert evidence_words(["a"], [], np.array([1.0, 0.0]), np.zeros((2, 1)), none=1) is None

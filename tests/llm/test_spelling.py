"""Spelling variants against a comparison of all words with each other."""

import random
import re
from collections import Counter

import pytest

from gridstage.llm.spelling import corpus_variants, near_words, pivots, spelling_variants


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def brute_force(counts, times=2):
    out = {}
    for word, n in counts.items():
        near = [(-m, w) for w, m in counts.items() if distance(word, w) == 1]
        best = min(near, default=None)
        form = best[1] if best and -best[0] >= times * n else None
        out[word] = (form, n, len(near), -best[0] if form else None)
    def root(w):
        return root(out[w][0]) if out[w][0] else w
    return {w: (f, root(w), n, near, form_n) for w, (f, n, near, form_n) in out.items()}


def made_up_words(size, letters, seed):
    """Random words and words derived from them by a few edits."""
    draws = random.Random(seed)
    words = {"".join(draws.choices(letters, k=draws.randint(5, 9))) for _ in range(size)}
    for word in list(words) * 2:
        at = draws.randrange(len(word))
        words.add(draws.choice([word[:at] + word[at + 1 :], word[:at] + draws.choice(letters) + word[at:], word[:at] + draws.choice(letters) + word[at + 1 :]]))
    return {w: draws.choice([3, 3, 4, 7, 8, 20, 41, 100]) for w in words if len(w) >= 5}


@pytest.mark.parametrize("letters, seed", [("ab", 1), ("abcdeé", 2), ("aaaaabc", 3)])
def test_equals_brute_force(spark, letters, seed):
    counts = made_up_words(120, letters, seed)
    found = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3))
    assert {r["word"]: tuple(r)[1:] for r in found.collect()} == brute_force(counts)


def test_two_edits(spark):
    counts = made_up_words(60, "abcd", 4)
    counts = {w: n for w, n in counts.items() if len(w) >= 6}
    pairs = near_words(spark.createDataFrame(list(counts.items()), "word string, n long"), edits=2).collect()
    wanted = {(a, b) for a in counts for b in counts if 1 <= distance(a, b) <= 2}
    assert {(r["word"], r["other"]) for r in pairs} == wanted and len(pairs) == len(wanted)


def test_pivots_are_the_rarest_disjoint_grams():
    places, weights = [(0, 0), (1, 1), (2, 2), (5, 3)], [5, 1, 5, 9]
    assert pivots(places, weights, 2) == [(0, 0), (2, 2)] or sum(weights[g] for _, g in pivots(places, weights, 2)) == 10


def test_words_of_whole_texts(spark):
    texts = [None, "", "Colour COLOUR colour; color", "colour école ÉCOLE école", "color_colour9colour œcolour", "x" * 100_000] + ["écoles color"] * 3
    docs = spark.createDataFrame([(i, t, "n", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int")
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")))
    kept = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    assert {r["word"]: tuple(r)[1:] for r in corpus_variants(docs).collect()} == brute_force(kept)
    assert corpus_variants(docs.limit(0)).collect() == []

"""Group the spelling variants of a corpus: words that differ by one character or a few.

Comparing all words with each other is out of the question, so candidates come from pairs of
neighbouring characters (grams), the rarest of a word first. Each edit can destroy at most one
of several grams that do not overlap. So with ``edits`` edits, one of edits + 1 disjoint grams
of a word, its pivots, stands in the other word as well, and close to the same place. It is
enough to look for the pivots of one word among the rarest 2 * edits + 1 grams of the other,
its prefix. Pivots are the rarest disjoint grams of the prefix, chosen by dynamic programming.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstage.llm.common import in_small_batches, saved

# Runs of a to z and U+00C0 to U+00FF, in the UTF-8 bytes of a lower-cased text.
WORD = re.compile(rb"(?:[a-z]++|\xc3[\x80-\xbf])++")
# Different words that a task counts before it passes the counts on.
COUNTED = 500_000
KEYS = "word string, n long, bound int, gram int, length int, position int"


def word_counts(documents: DataFrame) -> DataFrame:
    """(word, n): how often each word occurs in all texts. Only A to Z are lower-cased."""

    def counted(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[bytes] = Counter()
        rows = lambda: pd.DataFrame({"word": [w.decode() for w in found], "n": list(found.values())})
        for batch in batches:
            for text in batch["text"]:
                found.update(WORD.findall(text.encode().lower()))
                if len(found) > COUNTED:
                    yield rows()
                    found.clear()
        if found:
            yield rows()

    texts = in_small_batches(documents).select("text").where("text is not null")
    return texts.mapInPandas(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def pivots(places: list[tuple[int, int]], weights: list[int], count: int) -> list[tuple[int, int]]:
    """The ``count`` grams (position, gram) of least total weight that do not overlap.
    ``places`` is ordered by position; ``weights`` has the frequency of every gram."""
    # best[k] after each place: (weight, chosen) for k disjoint grams among the places so far.
    nothing = (float("inf"), [])
    states = [[(0, [])] + [nothing] * count]
    for i, (position, gram) in enumerate(places):
        free = i
        while free and places[free - 1][0] > position - 2:
            free -= 1
        state = list(states[-1])
        for k in range(1, count + 1):
            weight, chosen = states[free][k - 1]
            state[k] = min(state[k], (weight + weights[gram], chosen + [(position, gram)]))
        states.append(state)
    return states[-1][count][1]


def near_words(words: DataFrame, edits: int = 1) -> DataFrame:
    """(word, n, other, other_n) for all pairs of ``words`` (word, n) that can be turned into
    each other by 1 to ``edits`` inserted, deleted or replaced characters, in both directions.
    Words must be different and have at least 2 * edits + 2 characters."""
    grams = F.transform(F.sequence(F.lit(1), F.char_length("word") - 1), lambda i: F.substring("word", i, 2))
    counts = words.select(F.explode(grams).alias("gram")).groupBy("gram").count()
    # Pairs of characters, rarest first: at most the square of the alphabet.
    rarest = counts.orderBy("count", "gram").toPandas()
    rank = {g: i for i, g in enumerate(rarest["gram"])}
    weights = rarest["count"].tolist()
    # Where a gram that survives can be in the other word, and how long that word is.
    shifts = [(d, s) for d in range(-edits, edits + 1) for s in range(-edits, edits + 1) if abs(s) + abs(d - s) <= edits]

    def keyed(pivotal: bool) -> DataFrame:
        def rows(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = []
                for word, n in zip(batch["word"], batch["n"]):
                    places = [(i, rank[word[i : i + 2]]) for i in range(len(word) - 1)]
                    bound = sorted(g for _, g in places)[2 * edits]
                    # All places of the last gram belong to the prefix.
                    prefix = [p for p in places if p[1] <= bound]
                    if pivotal:
                        chosen = pivots(prefix, weights, edits + 1)
                        found += [(word, n, bound, g, len(word) + d, i + s) for i, g in chosen for d, s in shifts]
                    else:
                        found += [(word, n, bound, g, len(word), i) for i, g in prefix]
                yield pd.DataFrame(found, columns=["word", "n", "bound", "gram", "length", "position"])

        return words.select("word", "n").mapInPandas(rows, KEYS)

    a, b = keyed(pivotal=True).alias("a"), keyed(pivotal=False).alias("b")
    on = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("gram", "length", "position")]
    # The word whose prefix ends first has its pivots in the prefix of the other.
    first = F.struct("a.bound", "a.word") < F.struct("b.bound", "b.word")
    close = F.levenshtein("a.word", "b.word", edits).between(1, edits)
    pairs = a.join(b, [*on, first, close]).select("a.word", "a.n", F.col("b.word").alias("other"), F.col("b.n").alias("other_n")).distinct()
    pairs = saved(pairs)
    return pairs.unionByName(pairs.selectExpr("other as word", "other_n as n", "word as other", "n as other_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the links of ``forms`` (word, form) lead in the end. They must not
    loop. Every round doubles the length of the way that each word has gone."""
    ways = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = saved(ways.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        ways = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return ways


def spelling_variants(words: DataFrame, edits: int = 1, times: float = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of ``words`` (word, n).

    ``form`` is the commonest near word (ties: first in code-point order) if it occurs at least
    ``times`` as often as the word, else null. ``times`` must be over 1. ``root`` is where the
    forms lead from the word, or the word itself. An empty table gives no rows.
    """
    words = saved(words)
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form")))
    near = near_words(words, edits).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = words.join(near, "word", "left")
    common = -F.col("best.less") >= times * F.col("n")
    rows = saved(joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best.form")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n"),
    ))
    roots = _roots(rows.where("form is not null"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def corpus_variants(documents: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Spelling variants among the words of all texts that are long and common enough.
    Null texts have no words."""
    words = word_counts(documents).where((F.char_length("word") >= min_length) & (F.col("n") >= min_count))
    return spelling_variants(words)

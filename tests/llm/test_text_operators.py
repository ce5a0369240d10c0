"""Mixing, personal data, near-duplicates and packing against direct computations."""

import hashlib
import os
import random
import re
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from gridstage.llm import mixing, packing, privacy, simhash
from gridstage.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Nulls everywhere, blanks, a very long text, repeated rows and clashing column names."""
    long_text = " ".join(f"word{i % 977}" for i in range(30_000))
    rows = [(1, None, None, None, None), (None, "no id here", "en", "a", 1), (2, "", "en", "a", 0),
            (3, " \t\n", "en", "b", 3), (4, long_text, "en", "b", 1), (5, "same text", "en", "a", 9),
            (5, "same text", "en", "a", 9), (6, "same text", None, "é", 9)]
    frame = spark.createDataFrame(rows, DOCUMENTS)
    for name in ("key", "size", "rank", "fingerprint", "found", "copies", "document"):
        frame = frame.withColumn(name, F.lit("clash"))
    return frame


def documents(spark, folder):
    return spark.read.parquet(os.path.join(folder, "documents.parquet"))


def shared_targets(sizes, weights=(5, 2, 1), most=3):
    """Targets by repeated resharing: stop the sources above their limit, share the rest."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    stopped, total = {}, sum(sizes.values())
    while True:
        free = [s for s in order if s not in stopped]
        rest = total - sum(stopped.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if share[s] > most * sizes[s]]
        if not over:
            return stopped | share
        stopped |= {s: most * sizes[s] for s in over}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sources_reach_their_targets(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = mixing.mix(documents(spark, folder)).select("document.doc_id", "document.source", "document.text", "*").collect()
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        assert r["size"] == len(WORD.findall(r["text"] or "")) and 0 <= r["copies"] <= 3
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        longest[r["source"]] = max(longest[r["source"]], r["size"])
    wanted = shared_targets(sizes)
    for r in rows:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(wanted[r["source"]])
    for source, target in wanted.items():
        assert abs(taken[source] - target) <= longest[source] / 2 + 1


def test_targets_stop_at_three_times_a_source(spark):
    sizes = {"a": 10, "b": 1000, "c": 0, "d": 40, None: 500}
    rows = [(str(s), s, n) for s, n in sizes.items()]
    frame = spark.createDataFrame(rows, "key string, source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(frame, (5, 2, 1), 3).select("*").join(
        frame.select("key", "source"), "key").collect()}
    assert got == {k: pytest.approx(v) for k, v in shared_targets(sizes).items()}


def test_likelier_documents_are_taken_more_often(spark):
    """Twice the inclusion odds show in how often a document is among the taken ones."""
    rows = [(i, "w " * (1 if i % 2 else 15), "a") for i in range(400)] + [(1000 + i, "w " * 16, "b") for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.mix(frame, weights=(1, 3), length_exponent=0.25).where("document.source = 'a'")
    rate = {r["size"]: r["rate"] for r in taken.groupBy("size").agg(F.avg("copies").alias("rate")).collect()}
    assert rate[1] > rate[15] + 0.05


def test_mixing_repeats_documents_and_reruns_agree(spark, odd_rows):
    first = mixing.mixed_documents(odd_rows)
    assert first.columns == odd_rows.columns
    counts = lambda: {(r["doc_id"], r["source"]): r["count"] for r in
                      mixing.mixed_documents(odd_rows).groupBy("doc_id", "source").count().collect()}
    assert counts() == counts()
    assert mixing.mix(odd_rows.limit(0)).count() == 0


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def accepted(kind, match):
    digits = [int(c) for c in match if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def listed(text):
    spans = sorted((m.start(), i, m.end(), kind) for i, (kind, p) in enumerate(PATTERNS.items())
                   for m in re.finditer(p, text or "") if accepted(kind, m[0]))
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)


# Invented addresses and numbers in awkward positions.
AWKWARD = [
    "a@b.c_d@e.f x a@b.c@d.e", "1.2.3.4.5.6.7.8 999.1.1.1 01.02.003.4", "+1 (234) 555-1234 4111 1111 1111 1111@x.com",
    "4111-1111-1111-1111", "é😀 4111111111111111 mail: x@y.zz.", "x" * 50_000 + "@" + "y." * 9_000 + "z",
    "1" * 60_000, "1.1.1.1 " * 4_000, "", None, "12@34.5.6.7.8.9",
]


def test_patterns_find_what_a_plain_search_finds(spark, tmp_path):
    frame = spark.createDataFrame(list(enumerate(AWKWARD)), "doc_id long, text string")
    frame.write.parquet(str(tmp_path / "documents.parquet"))
    for r in privacy.private_spans_of(spark, str(tmp_path)).collect():
        expected = listed(AWKWARD[r["doc_id"]])
        assert r["base_sha256"] == hashlib.sha256(expected.encode()).hexdigest()
        assert [s for s in r["spans"].split(",") if not s.startswith("term")] == expected.split(",")


def test_patterns_on_documents(spark, sf_small):
    texts = {r["doc_id"]: r["text"] for r in documents(spark, sf_small).collect()}
    for r in privacy.private_spans_of(spark, sf_small).collect():
        assert r["base_sha256"] == hashlib.sha256(listed(texts[r["doc_id"]]).encode()).hexdigest()


def test_terms_that_give_an_entity_away_are_removed(spark):
    """An invented name always printed beside one invented number is removed with it."""
    rows = [(i, f"the case number {i} call Zebulon +1 (234) 555-1234 of {i} now") for i in range(6)]
    rows += [(100 + i, f"the case of call number {i} now") for i in range(60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("found", F.lit(1))
    clean = {r["doc_id"]: r["text"] for r in privacy.without_private_data(frame).collect()}
    assert all("Zebulon" not in t and "555" not in t for t in clean.values())
    assert clean[3] == "the case number 3 call <TERM> <PHONE> of 3 now"
    assert clean[103] == rows[9][1]


def test_disclosing_terms_are_removed_wherever_they_stand(spark):
    """An invented name far from its invented number, and once more in a later sentence."""
    filler = "the case of call number now and then was seen there by all"
    rows = [(i, f"{i} Zebulon, {filler} +1 (234) 555-1234 of {i}. {filler * 9}. Ask zebulon {i}") for i in range(6)]
    rows += [(100 + i, f"{filler * 9} ask {i}") for i in range(60)]
    rows += [(200 + i, f"{filler} Copied +1 (234) 555-9876") for i in range(6)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in privacy.without_private_data(frame).collect()}
    assert clean[3] == f"3 <TERM>, {filler} <PHONE> of 3. {filler * 9}. Ask <TERM> 3"
    assert clean[203] == f"{filler} Copied <PHONE>"
    assert clean[103] == rows[9][1]


def test_private_data_in_a_very_long_text(spark):
    """An invented server log of 100,000 lines: twice the lines must not take four times as long."""
    lines = [f"10.{i % 250}.{i // 250 % 250}.7 asks for page {i % 99}" for i in range(100_000)]
    frame = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    clean = privacy.without_private_data(frame).first()["text"]
    assert clean.split("\n") == [re.sub("^[0-9.]+", "<IP>", line) for line in lines]


def test_private_data_odd_rows(spark, odd_rows):
    clean = privacy.without_private_data(odd_rows)
    assert clean.columns == odd_rows.columns
    assert sorted(map(str, clean.collect())) == sorted(map(str, odd_rows.collect()))
    assert privacy.without_private_data(odd_rows.limit(0)).count() == 0


def direct_fingerprint(text, shingle=3):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def direct_groups(prints, bits=3):
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    ordered = sorted(root)
    for i, a in enumerate(ordered):
        for b in ordered[:i]:
            if (a ^ b).bit_count() <= bits:
                root[find(a)] = find(b)
    return {p: find(p) for p in prints}


def test_near_duplicates_match_all_pairs(spark, sf_small, tmp_path):
    odd = [(100_001, None), (100_002, ""), (100_003, " \n"), (100_004, "One two"), (100_005, "one TWO")]
    frame = documents(spark, sf_small).select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    frame.write.parquet(str(tmp_path / "documents.parquet"))
    prints = {r["doc_id"]: direct_fingerprint(r["text"]) for r in frame.collect()}
    groups, smallest = direct_groups(set(prints.values())), {}
    for doc_id, p in sorted(prints.items()):
        smallest.setdefault(groups[p], doc_id)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates_of(spark, str(tmp_path)).collect()}
    assert got == {d: (f"{p:016x}", smallest[groups[p]]) for d, p in prints.items()}
    kept = {r["doc_id"] for r in simhash.one_of_each_group(frame).collect()}
    assert kept == set(smallest.values())


def test_near_fingerprints_find_every_distance(spark):
    base = 0x0123456789ABCDEF
    flips = [(), (0,), (0, 1), (0, 40), (0, 1, 2), (0, 1, 40), (0, 40, 41), (50, 51, 52), (0, 1, 40, 41)]
    prints = {base ^ sum(1 << b for b in f) for f in flips}
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    got = {(r["a"], r["b"]) for r in simhash.near_fingerprints(frame, 3).collect()}
    assert got == {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3}


def test_near_duplicates_odd_rows(spark, odd_rows):
    assert simhash.near_duplicates(odd_rows).count() == odd_rows.count()
    kept = simhash.one_of_each_group(odd_rows)
    assert kept.columns == odd_rows.columns and kept.where("doc_id is null").count() == 1
    assert simhash.near_duplicates(odd_rows.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    """Repeated rows, copies without an id, and an id that occurs with two texts."""
    a, b, c, d = ("first text of all", "quite another one here", "nobody named this text", "the last words said")
    rows = [(3, b), (5, a), (5, b), (None, c), (None, c), (None, c), (7, d), (7, d), (None, d)]
    kept = simhash.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, b), (5, a), (None, c), (7, d)], key=str)


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 400), (400, 500), (7, 7), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(1, 201)} | {500: 400}


def test_packing_keeps_every_word_once(spark, odd_rows):
    rows = packing.pack(odd_rows, lengths=(64, 256, 1024), batch_words=20_000).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(WORD.findall(r["text"])) == r["words"]
        texts[r["doc_id"]].append((r["piece"], r["first_char"], r["text"]))
        sequences[r["sequence_id"]].append((r["position"], r["words"], r["capacity"]))
    for r in odd_rows.where("doc_id != 5").collect():
        parts = sorted(texts[r["doc_id"]])
        assert "".join(p[2] for p in parts) == (r["text"] or "")
        assert all((r["text"] or "")[a : a + len(t)] == t for _, a, t in parts)
    assert len(texts[5]) == 2
    for parts in sequences.values():
        parts.sort()
        filled = 0
        for position, words, capacity in parts:
            assert position == filled
            filled += words
        assert filled <= capacity and capacity == min(c for c in (64, 256, 1024) if c >= filled)
    assert packing.pack(odd_rows.limit(0)).count() == 0


def test_packing_fills_sequences(spark, sf_small):
    rows = packing.packed_sequences_of(spark, sf_small).groupBy("sequence_id", "capacity").agg(F.sum("words").alias("n"))
    places, words = rows.agg(F.sum("capacity"), F.sum("n")).first()
    assert words / places > 0.9


def test_packing_combines_texts_of_middling_size(spark):
    """300 words leave much of the shortest sequence empty, but 13 such texts fill the longest."""
    frame = spark.range(130).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), 300).alias("text")).coalesce(1)
    rows = packing.pack(frame).groupBy("sequence_id", "capacity").agg(F.sum("words").alias("n")).collect()
    assert sorted((r["capacity"], r["n"]) for r in rows) == [(4096, 3900)] * 10


def plain_best_fit(sizes, lengths):
    """Best fit that looks at every open bin, and fills each trial bin piece by piece."""
    bins, placed, stamp = [], {}, 0
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    for n, item in enumerate(order):
        size, later = sizes[item], [sizes[i] for i in order[n + 1:]]
        open_bins = [b for b in bins if b["capacity"] - b["used"] >= size]

        def cost_per_word(capacity):
            held = size
            for other in later:
                held += other if held + other <= capacity else 0
            return packing.sequence_cost(min(c for c in lengths if c >= held)) / max(1, held)

        if open_bins:
            chosen = min(open_bins, key=lambda b: (b["capacity"] - b["used"], -b["stamp"]))
        else:
            capacity = min((c for c in sorted(lengths) if c >= size), key=cost_per_word)
            chosen = {"number": len(bins), "capacity": capacity, "used": 0}
            bins.append(chosen)
        placed[item] = (chosen["number"], chosen["used"])
        stamp += 1
        chosen["used"] += size
        chosen["stamp"] = stamp
    return [placed[i] for i in range(len(sizes))]


@pytest.mark.parametrize("seed", range(6))
def test_best_fit_equals_the_plain_version(seed):
    draw = random.Random(seed)
    sizes = [draw.choice([0, 1, 3, 7, draw.randint(0, 64)]) for _ in range(150)]
    assert packing.best_fit(sizes, (8, 16, 32, 64)) == plain_best_fit(sizes, (8, 16, 32, 64))


def test_packing_ends_batches_of_empty_texts_and_of_long_words(spark):
    empty = spark.range(0, 5_000, 1, 1).select(F.col("id").alias("doc_id"), F.lit("").alias("text"))
    rows = packing.pack(empty, batch_pieces=1_000).groupBy("sequence_id").count().collect()
    assert sorted(r["count"] for r in rows) == [1_000] * 5
    long_words = spark.range(0, 40, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 10_000).alias("text"))
    rows = packing.pack(long_words, batch_characters=100_000).groupBy("sequence_id").agg(F.sum(F.length("text")).alias("n")).collect()
    assert [r["n"] for r in rows] == [100_000] * 4


def test_fingerprint_search_broadcasts_no_probes(spark):
    prints = spark.range(0, 4000, 1).select(F.xxhash64("id").alias("fingerprint"))
    near = simhash.near_fingerprints(prints.distinct(), 3)
    near.collect()
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()

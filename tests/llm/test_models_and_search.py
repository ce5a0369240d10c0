"""Held-out accuracy of the models, vector search against brute force, chat round trip,
and the whole pipeline."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridstage.llm import chat, language, neighbours, quality, topk
from gridstage.llm.common import shared_out


@pytest.fixture(scope="module")
def odd_texts(spark):
    """Null, empty, blank, symbol-only, repeated and very long texts, with clashing columns."""
    rows = [(1, None), (2, ""), (3, "  \n"), (4, "12 !! 34"), (5, "the cat " * 90_000), (5, "twice"), (5, "twice"), (None, "Ünïcode 😀")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    return frame.withColumn("lang", F.lit(None).cast("string")).withColumn("score", F.lit("x")).withColumn("told", F.lit("x"))


def test_quality_of_unseen_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    rows = quality.quality_scores_of(spark, folder).where("held_out").join(labels, "doc_id").collect()
    right = {q: [r["predicted"] == q for r in rows if r["quality"] == q] for q in (0, 1)}
    assert np.mean(right[1]) > 0.97 and np.mean(right[0]) > 0.9


def test_language_of_unseen_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = language.document_languages_of(spark, folder).where("held_out").join(known, "doc_id").collect()
    assert len(rows) > 200 and np.mean([r["lang_pred"] == r["lang"] for r in rows]) > 0.98


def test_models_on_odd_texts(spark, odd_texts):
    labels = spark.createDataFrame([(5, 1), (2, 0), (None, 1), (9, None)], "doc_id long, quality int")
    for fitted in (quality.learn_quality(labels, odd_texts), quality.fit_model([])):
        scores = quality.score_quality(odd_texts, fitted).collect()
        assert len(scores) == 8 and all(0 <= r["score"] <= 1 for r in scores)
    words = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "die katze und der hund", "de")], "doc_id long, text string, lang string")
    model = language.learn_languages(words.union(words), words.union(words))
    told = language.with_language(odd_texts, model).select("document.doc_id", "told.*").collect()
    assert {r["doc_id"]: r["lang"] for r in told if r["doc_id"] in (1, 2, 3, 4)} == dict.fromkeys((1, 2, 3, 4), "und")
    assert {r["lang"] for r in told if r["doc_id"] == 5} <= {"en", "de"}
    nothing = language.in_known_languages(odd_texts)
    assert nothing.columns == odd_texts.columns and nothing.count() == 0


@pytest.fixture(scope="module")
def embeddings(spark, tmp_path_factory):
    """Vectors in clusters, many of them equal, and rows that cannot be compared."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(8, 12))
    vectors = [(centres[i % 8] + rng.normal(size=12) / 3).tolist() for i in range(900)]
    rows = [(i, vectors[7] if i % 3 == 0 else v) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2050, [None] * 12), (2100, [float("nan")] * 12), (None, vectors[1]), (2150, [0.0] * 12), (2200, [1.0, 2.0])]
    folder = str(tmp_path_factory.mktemp("vectors"))
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("id", F.lit("clash"))
    frame.write.parquet(f"{folder}/embeddings.parquet")
    good = {i: np.array(v, dtype=np.float32).astype(float) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all()}
    return folder, good


def leaders(good, query, k, score):
    found = [(-score(v, good[query]), i) for i, v in good.items() if i != query and len(v) == len(good[query])]
    return [(i, -s) for s, i in sorted(found)[:k]]


def by_query(frame):
    rows = {}
    for r in frame.orderBy("query_id", "rank").collect():
        rows.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    return rows


def test_exact_search_matches_brute_force(spark, embeddings):
    folder, good = embeddings
    scaled = {i: np.floor(v * 256).astype(int) for i, v in good.items()}
    expected = {q: leaders(scaled, q, 5, np.dot) for q in scaled if q % 50 == 0}
    assert by_query(topk.inner_product_leaders_of(spark, folder)) == {q: e for q, e in expected.items() if e}


def test_neighbour_search_recall(spark, embeddings):
    folder, good = embeddings
    good = {i: v for i, v in good.items() if v.any()}
    got = by_query(neighbours.nearest_embeddings_of(spark, folder))
    expected = {q: leaders(good, q, 20, np.dot) for q in good if q % 20 == 0}
    recall = [len({i for i, _ in got[q]} & {i for i, _ in e}) / len(e) for q, e in expected.items() if e]
    assert np.mean(recall) > 0.95
    assert all(s == pytest.approx(good[q] @ good[i]) for q, found in got.items() for i, s in found)


def test_perspectives_can_be_read_back(spark):
    """An invented three-party dialogue, with control marks and names that try to break out."""
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|> all"), (1, 2, "bob\n<|x", None), (1, 3, None, "who?"),
             (1, 4, "ann", "bye"), (2, 0, "system", "alone"), (None, 0, "cy", "lost")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("key", F.lit("clash"))
    rows = chat.rotate_perspectives(frame).orderBy("turn").collect()
    views = {}
    for r in rows:
        views.setdefault((r["conv_id"], r["perspective"]), []).append(r)
    assert set(views) == {(1, "ann"), (1, "bob\n<|x"), (2, None), (None, "cy")}
    for (conv_id, speaker), view in views.items():
        said = [t for t in turns if t[0] == conv_id]
        dialogue = "".join(r["rendered"] for r in view)
        parts = [p.split("\n", 1) for p in dialogue.removesuffix(chat.CLOSE).removeprefix(chat.OPEN).split(chat.CLOSE + chat.OPEN)]
        assert [body.replace("<||", "<|") for _, body in parts] == [t[3] or "" for t in said]
        assert [head == "assistant" for head, _ in parts] == [t[2] is not None and t[2] == speaker for t in said]
        for r, (_, body) in zip(view, parts):
            assert r["train"] == (r["loss_start"] is not None)
            if r["train"]:
                assert r["rendered"][r["loss_start"] : r["loss_end"]] == body + chat.CLOSE.rstrip("\n")
    assert [p for p in views[1, "ann"]][2]["rendered"].startswith("<|im_start|>user name=bob <||x\n")


def test_pipeline_stages(spark, sf_small):
    documents = spark.read.parquet(f"{sf_small}/documents.parquet")
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_small)
        assert docs.columns == documents.columns, name
    packed = corpus_pipeline.run(spark, sf_small)
    assert packed.agg(F.sum("words")).first()[0] > 0
    assert packed.where("words > capacity").count() == 0


def test_rare_labels_keep_their_share_of_a_sample(spark):
    ids = spark.range(5_000).select(F.col("id").alias("doc_id"), F.expr("CASE WHEN id < 5 THEN 'a' WHEN id < 100 THEN 'b' ELSE 'c' END AS lang"))
    taken = shared_out(ids, "lang", 90).groupBy("lang").count().collect()
    got = dict(map(tuple, taken))
    assert got["a"] == 5 and got["b"] >= 30 and got["c"] >= 30 and sum(got.values()) == 90
    assert shared_out(ids, "lang", 9_000).count() == 5_000


def test_sample_equals_ranking_every_row(spark):
    ids = spark.range(20_000).select(
        (F.col("id") % 15_000).alias("doc_id"), F.when(F.col("id") % 15_000 % 50 == 0, "rare").otherwise("common").alias("lang")
    )
    ranked = [(r["lang"], r["doc_id"]) for r in ids.distinct().orderBy(F.xxhash64("doc_id")).collect()]
    rare, common = ([i for lang, i in ranked if lang == name] for name in ("rare", "common"))
    assert {r["doc_id"] for r in shared_out(ids, "lang", 1_000).collect()} == {*rare[:300], *common[:700]}


def test_fit_is_bounded_by_ngrams(spark):
    """Invented texts of thousands of different words, far more than the fit may hold."""
    words = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(3_000)), lambda i: F.concat(F.lit("w"), F.hash("doc_id", i).cast("string"))))
    mark = F.when(F.col("doc_id") % 2 == 1, " good good good").otherwise(" bad bad bad")
    texts = spark.range(60).withColumnRenamed("id", "doc_id").withColumn("text", F.concat(words, mark))
    labels = texts.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    model = quality.learn_quality(labels, texts, fit_ngrams=200_000)
    few = quality.learn_quality(labels, texts, fit_ngrams=2)
    assert np.count_nonzero(model.weights) and not np.count_nonzero(few.weights)


def test_hinge_model_reaches_the_optimum():
    """The dual optimum found by many small projected gradient steps over all rows."""
    draw = np.random.default_rng(3)
    x = draw.normal(size=(40, 6)) * (draw.random((40, 6)) < 0.7)
    y = np.where(x[:, 0] + 0.5 * draw.normal(size=40) > 0, 1.0, -1.0)
    cost = np.where(y > 0, 1.0, 0.5)
    signed = np.column_stack([x, np.ones(40)]) * y[:, None]
    dual = np.zeros(40)
    for _ in range(100_000):
        dual = np.clip(dual - 0.005 * (signed @ (signed.T @ dual) - 1), 0, cost)
    rows, columns = np.nonzero(x)
    starts = np.searchsorted(rows, np.arange(41))
    weights, bias = quality.fit_hinge(starts, columns, x[rows, columns], y, cost, rounds=3_000, seed=1)
    assert np.allclose([*weights[:6], bias], signed.T @ dual, atol=1e-3)


def test_language_scores_equal_a_plain_backoff(spark):
    """Known words by their log frequency, others by the mean over their longest known n-grams."""
    texts = {"aa": ["river stone river", "stone bridge rivers bridge"], "bb": ["fluss stein fluss", "stein bruecke fluesse bruecke"]}
    rows = [(i, t, lang) for i, (lang, t) in enumerate((lang, t) for lang, ts in texts.items() for t in ts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(frame, frame)
    grams = lambda word, n: [word[i : i + n] for i in range(len(word) - n + 1)] if n else [word]
    logs = []
    for n in range(language.NGRAM + 1):
        counts = [Counter(g for t in ts for w in t.split() for g in grams(w, n)) for ts in texts.values()]
        known = [g for g in set().union(*counts) if max(c[g] for c in counts) >= 2]
        sizes = [sum(c.values()) + 0.5 * (len(known) + 1) for c in counts]
        logs.append({g: np.log([(c[g] + 0.5) / size for c, size in zip(counts, sizes)]) for g in known})
    asked = ["river bridges", "steinfluss", "stone stein qqq", "qqq"]
    for text, got in zip(asked, language.log_likelihoods(model, asked)[0]):
        expected = np.zeros(2)
        for word in text.split():
            for n in (0, *range(language.NGRAM, 0, -1)):
                if found := [logs[n][g] for g in grams(word, n) if g in logs[n]]:
                    expected += np.mean(found, axis=0)
                    break
        assert np.allclose(got, expected, atol=1e-4)


def test_empty_tables_give_no_rows(spark):
    texts = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    vectors = spark.createDataFrame([], "id long, vector array<double>")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert quality.score_quality(texts, quality.learn_quality(labels, texts)).count() == 0
    assert language.with_language(texts, language.learn_languages(texts, texts)).count() == 0
    assert topk.top_k(vectors, vectors, 3).count() == 0
    assert neighbours.nearest_neighbours(vectors, vectors, 3).count() == 0
    assert chat.rotate_perspectives(turns).count() == 0


def test_neighbours_are_found_over_several_blocks(spark):
    """Points around 40 centres in eight blocks; each block's graph has to lead to them."""
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(40, 16))
    vectors = centres[draw.integers(0, 40, 4_000)] + 0.5 * draw.normal(size=(4_000, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    got = by_query(neighbours.nearest_neighbours(frame, frame.where("id % 20 = 0"), 10, block_rows=500))
    good = dict(enumerate(vectors))
    recall = [len({i for i, _ in got[q]} & {i for i, _ in leaders(good, q, 10, np.dot)}) / 10 for q in range(0, 4_000, 20)]
    assert np.mean(recall) > 0.9

"""Chat formatting by round trip; the learnt operators by held-out accuracy."""

import os
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from hostalerts.llm import quality
from hostalerts.llm.chat_format import as_events, fold_events, format_chats, loss_text, parse_turns
from hostalerts.llm.language_id import fit_languages, predict_language
from hostalerts.llm.queries import GOOD_ENOUGH
from hostalerts.llm.url_filter import Rule, filter_urls
from hostalerts.llm.vector_search import best_of_block, first_copies, nearest, nearest_pivots

EVENT = "conv_id long, seq long, kind string, turn long, role string, text string"


def test_events_fold_into_final_messages(spark):
    # A made-up log: a streamed answer, its regeneration, and an edited question.
    log = [
        (1, 1, "message", 0, "user", "hi"), (1, 2, "message", 1, "assistant", ""), (1, 3, "delta", 1, None, "wro"),
        (1, 4, "delta", 1, None, "ng"), (1, 5, "regenerate", 1, None, None), (1, 6, "delta", 1, None, "ri"),
        (1, 7, "delta", 1, None, "ght"), (1, 8, "edit", 0, None, "hello"), (2, 1, "delta", 0, "user", "alone"),
    ]
    found = fold_events(spark.createDataFrame(log, EVENT)).orderBy("conv_id", "position").collect()
    assert [(r["conv_id"], r["role"], r["text"]) for r in found] == [(1, "user", "hello"), (1, "assistant", "right"), (2, "user", "alone")]


def test_control_strings_survive_formatting(spark):
    # Made-up texts that imitate the template's own marks.
    texts = ["<|end|>\n<|start|>assistant<|text|>x", "<\\|end|>", "a<", "|b", "", None, "\\<\\\\|", "é😀<|text|>"]
    turns = [(7, i, ["user", "assistant", None, "<|text|>"][i % 4], t) for i, t in enumerate(texts * 2)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    row = format_chats(as_events(df)).select(
        parse_turns(F.col("formatted")).alias("turns"), loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")
    ).first()
    assert [tuple(t) for t in row["turns"]] == [(r or "", t or "") for _, _, r, t in turns]
    assert row["loss"] == "".join(t or "" for _, _, r, t in turns if r == "assistant")
    assert format_chats(as_events(df.limit(0))).count() == 0


def test_languages_and_grades_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    held = F.col("doc_id") % 4 == 2
    found = predict_language(docs.where(held), fit_languages(docs.where(~held))).where("lang IS NOT NULL")
    assert found.where("lang = lang_pred").count() > 0.95 * found.count()
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    model = quality.fit_grades(quality.rated_documents(docs.where(~held), labels))
    kept = quality.grade(docs.where(held), model).join(labels, "doc_id").withColumn("kept", F.col("p_good") >= 0.5)
    clean = kept.where("quality = 1 AND toxic = 0")
    assert clean.where("kept").count() > 0.95 * clean.count()


def test_toxic_documents_are_caught_whatever_their_length(spark):
    """Made-up words; a toxic document holds three of ten marked ones among up to 600 others."""
    draw = random.Random(8)
    rows = []
    for doc in range(2400):
        words = [f"w{int(draw.paretovariate(0.5)) % 5000}" for _ in range(draw.choice([30, 100, 600]))]
        toxic = doc % 8 == 0
        rows.append((doc, " ".join(words + [f"bad{i}" for i in draw.sample(range(10), 3 * toxic)]), 0 if toxic else 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality.fit_grades(docs.where("doc_id % 3 <> 0"))
    kept = quality.grade(docs.where("doc_id % 3 = 0"), model).withColumn("kept", F.col("p_good") >= GOOD_ENOUGH)
    toxic, clean = kept.where("grade = 0"), kept.where("grade = 2")
    assert toxic.where("kept").count() <= 0.05 * toxic.count()
    assert clean.where("kept").count() >= 0.98 * clean.count()


def test_models_take_odd_rows(spark):
    odd = spark.createDataFrame([(1, None, None), (2, "", "en"), (3, "123", "en"), (4, "abc", None)], "doc_id long, text string, lang string")
    for docs in (odd, odd.limit(0)):
        assert predict_language(docs, fit_languages(docs)).where("lang_pred <> 'und'").count() == 0
        model = quality.fit_grades(docs.select("text", F.lit(2).alias("grade")))
        assert quality.grade(docs, model).where("p_good = 1").count() == docs.count()


def test_grading_sends_only_texts_to_python(spark):
    """An interval cannot go to Python, so it must stay where it is; a filter on a grade
    does not have texts judged twice."""
    docs = spark.createDataFrame([(1, "some words", 0.5), (2, None, 0.5)], "doc_id long, text string, p_good double")
    docs = docs.withColumn("age", F.expr("make_interval(1, 2)"))
    model = quality.fit_grades(docs.select("text", F.lit(2).alias("grade")))
    graded = quality.grade(docs, model)
    assert graded.columns == ["doc_id", "text", "age", "expected_grade", "p_not_toxic", "p_good"]
    good = graded.where("p_good > 0.9")
    assert good.where("CAST(age AS STRING) = '1 years 2 months'").count() == 2
    plan = good._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def fitted_on(monkeypatch, rated, **settings):
    """The features and grades a model is fitted on."""
    taken = []
    monkeypatch.setattr(quality, "GradeModel", lambda *found: taken.extend(found))
    quality.fit_grades(rated, **settings)
    return taken


def test_documents_without_text_do_not_fill_the_sample(spark, monkeypatch):
    # Made-up documents: half have no text, a quarter are copies of one text.
    text = F.expr("CASE WHEN id % 2 = 0 THEN NULL WHEN id % 4 = 1 THEN 'copy' ELSE concat('some words ', id) END")
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    labels = docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    features, grades = fitted_on(monkeypatch, quality.rated_documents(docs, labels), sample=400)
    assert 300 < len(features) == len(grades) <= 400
    empty = sum(np.array_equal(f, quality._features(None)) for f in features)
    assert 0.4 < empty / len(features) < 0.6


def test_long_documents_teach_all_their_words(spark, monkeypatch):
    text = " ".join(f"word{i}" for i in range(9000))
    features, _ = fitted_on(monkeypatch, spark.createDataFrame([(1, text, 2)], "doc_id long, text string, grade int"))
    assert np.array_equal(features[0], quality._features(text)) and len(features[0]) > 8900


def test_url_verdicts_replace_columns_of_their_names(spark):
    pages = spark.createDataFrame([(1, "http://a.net/x", 5.0, "old", "h")], "page_id int, url string, score double, verdict string, host string")
    for table in (pages, pages.limit(0)):
        found = filter_urls(table, [Rule("net", "/", "block")])
        assert sorted(found.columns) == ["host", "page_id", "path", "rule", "score", "url", "verdict"]
        assert [(r["host"], r["verdict"], r["score"]) for r in found.collect()] == [("a.net", "block", None)][: table.count()]


def test_url_rules(spark):
    rules = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow")]
    urls = ["http://A.example.NET/en/1?q#f", "https://example.net/de/", "x://net", "ftp://notexample.net/en/", None, "no host"]
    found = filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), rules).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in found] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/de/", "net/", "block"), ("net", "", None, "allow"),
        ("notexample.net", "/en/", "net/", "block"), ("", "", None, "allow"), ("", "", None, "allow"),
    ]


def test_every_rejected_url_is_learnt(spark):
    # Made-up URLs: one rejected pattern in a hundred is rare, and its unruled pages are alike.
    rules = [Rule("bad.org", "/", "block"), Rule("good.org", "/", "allow")]
    rare = F.expr("CASE WHEN id % 2 = 0 THEN concat('http://good.org/news/', id) WHEN id < 29970 THEN concat('http://bad.org/ads/', id) "
                  "ELSE concat('http://bad.org/', repeat('x', 2100), '/zqzqzq/', id) END")
    urls = spark.range(30_000).select(rare.alias("url")).unionByName(spark.createDataFrame([("http://else.com/zqzqzq/zqzqzq/zqzqzq",)], "url string"))
    found = filter_urls(urls, rules).where("host = 'else.com'").collect()
    assert [r["verdict"] for r in found] == ["block"]


def test_nearest_vectors_recall(spark, sf001):
    vectors = spark.read.parquet(os.path.join(sf001, "embeddings.parquet"))
    found = nearest(vectors, vectors.where("vec_id % 20 = 0")).toPandas()
    table = vectors.toPandas()
    matrix, ids, hits = np.stack(table["embedding"]).astype(float), table["vec_id"].to_numpy(), []
    for query, rows in found.groupby("query_id"):
        scores = matrix @ matrix[ids == query][0]
        scores[ids == query] = -np.inf
        hits.append(len(set(ids[np.lexsort((ids, -scores))[:20]]) & set(rows["vec_id"])) / 20)
        assert len(rows) == 20 and rows.sort_values("rank")["score"].is_monotonic_decreasing
    assert np.mean(hits) >= 0.9
    odd = spark.createDataFrame([(1, [1.0, 0.0]), (2, None), (3, [0.0, 0.0]), (4, [None, 1.0]), (5, [1.0, float("nan")]), (6, [1.0, 0.0])], "vec_id long, embedding array<double>")
    assert [(r["query_id"], r["vec_id"]) for r in nearest(odd, odd.where("vec_id < 6")).collect()] == [(1, 6)]
    assert nearest(odd.limit(0), odd).count() == 0


def test_nearest_vectors_compares_few_and_finds_them_beside_copies():
    # Made-up vectors: half of the block is one vector, whose copies must not crowd out the rest.
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(8000, 32))
    matrix[::2] = matrix[0]
    pivots = matrix[1:257:2] / np.linalg.norm(matrix[1:257:2], axis=1)[:, None]
    held = pd.DataFrame({"vec_id": np.arange(8000), "vector": list(matrix), "pivots": list(nearest_pivots(matrix, pivots, 64))})
    held["file"] = held["pivots"].str[0]
    asked = held[1:400:2].assign(query_id=held["vec_id"], pivots=list(nearest_pivots(matrix[1:400:2], pivots, 128)), opened=128)
    found = best_of_block(asked, first_copies(held, 20), 128, 20, 0.1)
    hits = []
    for query, rows in found.groupby("query_id"):
        scores = matrix @ matrix[query]
        scores[query] = -np.inf
        hits.append(len(set(np.lexsort((held["vec_id"], -scores))[:20]) & set(rows["vec_id"])) / 20)
    assert len(hits) == 200 and np.mean(hits) >= 0.9

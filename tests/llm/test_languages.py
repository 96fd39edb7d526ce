"""Phrase counts against a plain search, and languages in many scripts (made-up words)."""

import math
import random

from pyspark.sql import functions as F

from hostalerts.llm.language_id import STRETCH, LanguageModel, fit_languages, predict_language


def plain_bits(text, sample):
    """Greedy parsing of each stretch into the longest strings that the sample holds."""
    text, sample, phrases = text.lower(), sample.lower(), 0
    for at in range(0, max(1, len(text)), STRETCH):
        phrases, phrase = phrases + 1, ""
        for char in text[at : at + STRETCH]:
            if phrase + char in sample:
                phrase += char
            else:
                phrases, phrase = phrases + 1, char if char in sample else ""
    return phrases * math.log2(len(sample) + 2)


def test_phrases_match_a_plain_search():
    draw = random.Random(4)
    alphabets = {"a": "abcde ", "b": "cdefgh ", "c": "éßж 一二"}
    samples = {k: "".join(draw.choices(v, k=900)) for k, v in alphabets.items()}
    texts = ["", "x", "Ab", "😀a"] + ["".join(draw.choices("abcdefghé一 ж", k=n)) for n in (5, 255, 256, 257, 3000)]
    texts.append(samples["b"][100:700])
    found = LanguageModel(samples).code_lengths(texts)
    for text, row in zip(texts, found):
        assert [round(x, 6) for x in row] == [round(plain_bits(text, samples[k]), 6) for k in "abc"]


def test_every_script_has_its_own_alphabet(spark):
    """Twenty made-up languages of 50 letters each, told apart in pairs by their words."""
    draw, rows = random.Random(6), []
    for n in range(20):
        letters = [chr(0x4E00 + 60 * (n // 2) + i) for i in range(50)]
        words = ["".join(draw.choices(letters, k=4)) for _ in range(80)]
        rows += [(100 * n + i, f"l{n:02}", " ".join(draw.choices(words, k=40))) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = predict_language(docs.where("doc_id % 3 = 0"), fit_languages(docs.where("doc_id % 3 > 0")))
    assert found.where("lang = lang_pred").count() == found.count()


def test_samples_come_from_whole_texts_and_not_from_copies(spark):
    """What tells two made-up languages apart stands behind 5,000 equal characters; half
    of all rows are copies of one text."""
    tail = F.when(F.col("id") % 2 == 0, F.lit("kalo miru ")).otherwise(F.lit("wexo tyth "))
    text = F.concat(F.repeat(F.lit("same "), 1000), F.repeat(F.concat(tail, F.col("id").cast("string")), 300))
    docs = spark.range(400).select("id", F.expr("IF(id % 2 = 0, 'k', 'w')").alias("lang"), text.alias("text"))
    copies = spark.range(400).select("id", F.lit("k").alias("lang"), F.lit("kalo").alias("text"))
    model = fit_languages(docs.union(copies))
    probe = spark.createDataFrame([("k", "miru kalo miru"), ("w", "tyth wexo tyth")], "lang string, text string")
    assert predict_language(probe, model).where("lang = lang_pred").count() == 2

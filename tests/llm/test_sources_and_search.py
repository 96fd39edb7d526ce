"""Source audit, source mix and lexical search against brute-force versions."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hostalerts.llm import lexical_search, source_audit
from hostalerts.llm.lexical_search import search
from hostalerts.llm.source_audit import audit_sources
from hostalerts.llm.source_mix import mix_sources
from tests.llm.test_documents import made_up_texts

SCHEMA = "doc_id long, text string, lang string, source string, score string, rank string, place string"
LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module", params=[3, 4])
def rows(request):
    texts = made_up_texts(request.param, 150)
    langs, sources = ["en", "de", None], ["web", "Web", "", None, "bücher", "z"]
    made = [(doc, text, langs[doc % 7 % 3], sources[doc % 11 % 6], "x", None, "y") for doc, text, *_ in texts]
    return [*made, (900, None, "xx", "only", "", "", ""), (901, "one two", "yy", "a", "", "", ""), (902, "", "yy", "b", "", "", "")]


def audited(rows, top):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        groups.add((lang, source))
        for key in ((lang, source), lang):
            counts[key].update(words)
        docs[lang].update(set(words))
    want = set()
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= 3]

        def shares(key):
            total = sum(counts[key][t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[key][t] + 1) // total for t in kept}

        cost = lambda p, q: (p - q) ** 2 // q
        p, q = shares((lang, source)), shares(lang)
        terms = [(t, cost(p[t], q[t])) for t in kept if counts[lang, source][t] and p[t] > q[t]]
        pairs = []
        for other in {s for l, s in groups if l == lang and s != source}:
            r = shares((lang, other))
            pairs.append((other, sum(cost(p[t], r[t]) for t in kept)))
        for part, items in (("term", terms), ("pair", pairs)):
            items.sort(key=lambda x: (-x[1], x[0].encode()))
            want |= {(lang, source, part, item, value, i) for i, (item, value) in enumerate(items[: top if part == "term" else None], 1)}
    return want


@pytest.mark.parametrize("limits", [{}, {"HELD_TERMS": 50, "BLOCK_TERMS": 40, "TILE": 2}])
def test_audit_equals_pricing_every_term(spark, rows, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(source_audit, name, value)
    found = audit_sources(spark.createDataFrame(rows, SCHEMA).repartition(3), top=20).collect()
    assert set(map(tuple, found)) == audited(rows, 20) and len(found) == len(set(found))


def test_mix_reaches_the_targets(spark, rows):
    found = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    words = {doc: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc, text, *_ in rows}
    assert {r["_id"]: r["size"] for r in found} == words and len(found) == len(rows)
    source_of = {row[0]: row[3] for row in rows}
    sizes = Counter()
    for doc, n in words.items():
        sizes[source_of[doc]] += n
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    # Deal the words again and again until no source is above its limit.
    target, full = {}, set()
    while True:
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        unit = left / sum(w for s, w in weight.items() if s not in full)
        target = {s: 2 * sizes[s] if s in full else unit * weight[s] for s in sizes}
        above = {s for s in sizes if target[s] > 2 * sizes[s]}
        if not above:
            break
        full |= above
    taken = Counter()
    for r in found:
        source = source_of[r["_id"]]
        assert r["target"] == pytest.approx(target[source]) and r["source_size"] == sizes[source]
        assert r["copies"] in (0, 1, 2) and r["taken"] == r["copies"] * r["size"]
        taken[source] += r["taken"]
    for source, wanted in target.items():
        gap = wanted - taken[source]
        moves = [c * r["size"] for r in found for c in (1, -1) if source_of[r["_id"]] == source and 0 <= r["copies"] + c <= 2]
        # Close, or as close as one more or one less copy of any document can bring it.
        assert abs(gap) <= 0.02 * wanted or all(abs(gap - move) >= abs(gap) for move in moves)
    again = mix_sources(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert set(again) == set(found)


def scored(rows, items, k):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    docs = {doc: Counter(terms(text)) for doc, text, *_ in rows}
    docs = {doc: held for doc, held in docs.items() if held}
    N, L = len(docs), sum(sum(held.values()) for held in docs.values())
    df = Counter(t for held in docs.values() for t in held)
    want = set()
    for item, text in items:
        scores = []
        for doc, held in docs.items():
            m = 75 + 25 * sum(held.values()) * N // L
            weight = lambda t: math.floor(1000 * math.log((2 * N + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (10**9 * held[t] // (1000 * held[t] + 12 * m)) for t in terms(text))
            if score > 0:
                scores.append((-score, doc))
        want |= {(item, i, doc, -score) for i, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return want


@pytest.mark.parametrize("limits", [{}, {"LEAF": 2, "TREE": 60, "BLOCK_TERMS": 30}])
def test_search_equals_scoring_every_document(spark, rows, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(lexical_search, name, value)
    items = [(i, text) for i, (_, text, *_) in enumerate(rows) if i % 9 == 0 and len(text or "") < 5000]
    items += [(1000, "THE the tion no_such_term ß"), (1001, None), (1002, " ;"), (1003, "absent")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = search(docs, spark.createDataFrame(items, "item_id long, text string"), k=7).collect()
    assert set(map(tuple, found)) == scored(rows, items, 7) and len(found) == len(set(found))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, "a b", "en", "s", "", "", "")], SCHEMA)
    items = some.select(F.col("doc_id").alias("item_id"), "text")
    assert audit_sources(empty).isEmpty() and mix_sources(empty).isEmpty()
    assert search(empty, items).isEmpty() and search(some, items.limit(0)).isEmpty()
    (mixed,) = mix_sources(some).collect()
    assert (mixed["size"], mixed["target"]) == (2, 3.0) and mixed["taken"] in (2, 4)

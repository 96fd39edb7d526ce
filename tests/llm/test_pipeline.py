"""The stages of the corpus pipeline, one after another, on tables with odd rows."""

import re

import corpus_pipeline
from hostalerts.llm.rows import table
from hostalerts.session import materialize


def test_every_stage_takes_what_the_last_one_kept(spark, odd):
    docs = table(spark, odd, "documents")
    columns, before = docs.columns, docs.count()
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, odd), name)
        assert docs.columns == columns and 0 < docs.count() <= before
        before, kept[name] = docs.count(), {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    bare = [re.sub(r"[\x20\x09-\x0D]", "", text) for text in kept["exact_dedup"].values()]
    assert len(set(bare)) == len(bare) < len(kept["quality"])
    assert len(kept["near_dedup"]) < len(kept["exact_dedup"])
    cut, whole = kept["repeated_passages"], kept["near_dedup"]
    assert set(cut) == set(whole) and sum(map(len, cut.values())) < sum(map(len, whole.values()))
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd).collect()
    assert {r["doc_id"] for r in packed} == set(cut)
    for doc in cut:
        pieces = sorted((r["start"], r["length"], len(r["ids"]), r["doc_tokens"]) for r in packed if r["doc_id"] == doc)
        assert [start for start, *_ in pieces] == [sum(p[1] for p in pieces[:i]) for i in range(len(pieces))]
        assert sum(p[1] for p in pieces) == pieces[0][3] and all(p[1] == p[2] for p in pieces)

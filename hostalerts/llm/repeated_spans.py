"""Removal of passages that stand earlier in the corpus, byte for byte.

A byte goes if some string of 100 bytes around it also starts earlier: in a document
with a smaller id, or further ahead in the same one.

Documents are taken in by batches, in the order of their ids.  Each batch gets a
suffix array, sorted tables of its suffixes, cut down to those that start at anchors
(see ``anchors``).  It is scanned, merged in sorted order, together with the arrays
of earlier batches; neighbours with equal beginnings are matches.  Arrays of about
equal size are merged into one, so a growing corpus keeps few of them.

Where a match ends inside an entry, the entry's strings are looked up in small groups
and, where it ends inside a group, one by one.  Within a task only the first of equal entries is sent on, so a passage that
stands in every document makes a row a task, not one a document.

Defined cases: texts are compared as UTF-8; null is empty; documents under 100 bytes
stay whole; null ids come first, and rows that share an id are ordered by the hash of
their text; rows equal in id and text are one document; an empty table gives no rows;
other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostalerts.llm.anchors import MATCH, anchor, covering, hashes, runs, stretch
from hostalerts.llm.rows import text_mark
from hostalerts.session import materialize
from hostalerts.shipping import ship_package

DOC = ["_id", "_mark"]
GROUP = 8
ENTRY = "_id long, _mark long, key long, cover long, first long, last long, known boolean"


def _short_mark(text: Column) -> Column:
    """Tells apart the few rows that may share an id, in three bytes of each entry."""
    return F.pmod(text_mark(text), F.lit(1 << 24))


def _text_bytes(text) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "replace") if isinstance(text, str) else b"", np.uint8)


def _entries(batches: Iterator[pd.DataFrame], split) -> Iterator[pd.DataFrame]:
    """Rows of ``split(text, spans)`` for each document: the first of equal ones in
    the batch as they are, the others joined into stretches known to be repeated."""
    for batch in batches:
        batch = batch.drop_duplicates(DOC).sort_values(DOC, na_position="first")
        spans = batch["spans"] if "spans" in batch else [None] * len(batch)
        parts = [split(_text_bytes(text), s) for text, s in zip(batch["text"], spans)]
        doc = np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts])
        if not len(doc):
            continue
        key, cover, first, last = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((np.arange(len(key)), cover, key))
        again = (key[order][1:] == key[order][:-1]) & (cover[order][1:] == cover[order][:-1])
        known = np.zeros(len(key), bool)
        known[order[1:][again]] = True
        opens = ~known
        opens[0] = True
        opens[1:] |= ~known[:-1] | (doc[1:] != doc[:-1]) | (first[1:] != last[:-1] + 1)
        at = np.flatnonzero(opens)
        ids = batch["_id"].array.take(doc[at])
        marks = batch["_mark"].to_numpy()[doc[at]]
        yield pd.DataFrame(
            {
                "_id": ids,
                "_mark": marks,
                "key": np.where(known[at], marks, key[at].view(np.int64)),
                "cover": cover[at].view(np.int64),
                "first": first[at],
                "last": last[np.append(at[1:], len(key)) - 1],
                "known": known[at],
            }
        )


def _at_anchors(text: np.ndarray, spans) -> tuple[np.ndarray, ...]:
    return runs(text)


def _starts(spans) -> tuple[np.ndarray, np.ndarray]:
    """Every window start in the spans, in order, and the number of its span."""
    first, last = np.array(sorted((s["first"], s["last"]) for s in spans)).T
    sizes = last - first + 1
    return np.arange(sizes.sum()) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes), np.repeat(np.arange(len(first)), sizes)


def _by_groups(text: np.ndarray, spans) -> tuple[np.ndarray, ...]:
    """The windows in the spans by up to ``GROUP`` neighbours, counted from their
    anchor; a group's key is what all of its windows share."""
    short, wide = hashes(text)
    starts, span = _starts(spans)
    anchors = np.array([anchor(short, s["first"]) for s in sorted(spans, key=lambda s: (s["first"], s["last"]))])[span]
    group = (anchors - starts) // GROUP
    first = np.flatnonzero(np.concatenate([[True], (group[1:] != group[:-1]) | (span[1:] != span[:-1])]))
    last = np.append(first[1:], len(starts)) - 1
    latest = anchors[first] - GROUP * group[first]
    key = stretch(wide, latest, latest - GROUP + 1 + MATCH)
    return key, covering(wide, starts[first], starts[last], latest), starts[first], starts[last]


def _one_by_one(text: np.ndarray, spans) -> tuple[np.ndarray, ...]:
    """Every string of ``MATCH`` bytes that starts in one of the spans."""
    short, wide = hashes(text)
    starts, _ = _starts(spans)
    return stretch(wide, starts, starts + MATCH), short[starts], starts, starts


def _merged(entries: DataFrame) -> DataFrame:
    """Entries in sorted order, each with whether an equal one stands earlier
    (``again``) and whether its key also begins other strings (``open``)."""
    order = ["key", "cover", F.asc_nulls_first("_id"), "_mark", "first"]
    cover = F.when(~F.col("known"), F.col("cover"))
    same_key = Window.partitionBy("key")
    equal = Window.partitionBy("key", "cover").orderBy(*order[2:])
    return (
        entries.repartition("key")
        .sortWithinPartitions(*order)
        .withColumn("open", F.min(cover).over(same_key) != F.max(cover).over(same_key))
        .withColumn("again", F.col("known") | (F.rank().over(equal) > 1))
    )


class SuffixIndex:
    """Suffix arrays of all batches so far, the largest first."""

    def __init__(self):
        self.levels: list[tuple[DataFrame, int]] = []

    def add(self, docs: DataFrame, last: bool = False) -> DataFrame:
        """Take in a batch (_id, _mark, text) and return its entries that are repeated
        (``again``) or have to be looked into (``open``), with older ones of the latter."""
        own = docs.mapInPandas(lambda b: _entries(b, _at_anchors), ENTRY).withColumn("old", F.lit(False))
        for level, _ in self.levels:
            own = own.unionByName(level.withColumn("old", F.lit(True)))
        merged = _merged(own)
        # Of earlier batches' entries, only those that new ones make doubtful are looked at again.
        merged = materialize(merged.where("again OR open" if last else "open OR NOT old"), "suffixes")
        if not last:
            fresh = merged.where("NOT old AND NOT again").select("_id", "_mark", "key", "cover", "first", "last", "known")
            self.levels.append((fresh, fresh.count()))
            while len(self.levels) > 1 and self.levels[-2][1] < 2 * self.levels[-1][1]:
                (a, n), (b, m) = self.levels[-2:]
                both = a.unionByName(b).repartition("key").sortWithinPartitions("key", "cover")
                self.levels[-2:] = [(materialize(both, "suffix-level"), n + m)]
        return merged.where("open OR (again AND NOT old)")


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", batches: int = 2) -> DataFrame:
    """Per document: _id, _mark, n_bytes, n_removed, n_spans and kept_bytes.

    More batches mean smaller sorts, but each reads the arrays of all batches before it."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("_id"), _short_mark(F.col(text_col)).alias("_mark"), F.col(text_col).alias("text"))
    shares = [i / batches for i in range(1, batches)]
    ends = texts.agg(F.percentile_approx("_id", shares).alias("ends")).first()["ends"] if shares else []
    index, found, low = SuffixIndex(), None, None
    for high in [*sorted(set(ends or [])), None]:
        part = texts if low is None else texts.where(F.col("_id") > low)
        part = part if high is None else part.where(F.col("_id").isNull() | (F.col("_id") <= high))
        matches = index.add(part, last=high is None)
        found, low = matches if found is None else found.unionByName(matches), high

    span = F.struct("first", "last")
    spans = found.where("again AND NOT old").select(*DOC, "first", "last")
    for split in (_by_groups, _one_by_one):
        unsure = found.where("open AND NOT again").groupBy(*DOC).agg(F.collect_set(span).alias("spans"))
        same = texts["_id"].eqNullSafe(unsure["_id"]) & (texts["_mark"] == unsure["_mark"])
        inside = texts.join(unsure, same).select(texts["_id"], texts["_mark"], "text", "spans")
        found = _merged(inside.mapInPandas(lambda b, split=split: _entries(b, split), ENTRY))
        found = materialize(found.where("again OR open"), "closer-look")
        spans = spans.unionByName(found.where("again").select(*DOC, "first", "last"))
    spans = materialize(spans.groupBy(*DOC).agg(F.collect_list(span).alias("spans")), "repeated-spans")

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for text, gone in zip(part["text"], part["spans"]):
                text = _text_bytes(text)
                edges = np.zeros(len(text) + 1, np.int32)
                if gone is not None and len(gone):
                    np.add.at(edges, [s["first"] for s in gone], 1)
                    np.add.at(edges, [s["last"] + MATCH for s in gone], -1)
                stays = edges.cumsum()[:-1] == 0
                opens = np.count_nonzero(~stays[1:] & stays[:-1]) + int(len(stays) > 0 and not stays[0])
                rows.append((len(text), len(text) - int(stays.sum()), opens, text[stays].tobytes()))
            yield pd.concat([part[DOC], pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_bytes"], index=part.index)], axis=1)

    same = texts["_id"].eqNullSafe(spans["_id"]) & (texts["_mark"] == spans["_mark"])
    joined = texts.join(spans, same, "left").select(texts["_id"], texts["_mark"], "text", "spans")
    return joined.mapInPandas(cut, "_id long, _mark long, n_bytes long, n_removed long, n_spans long, kept_bytes binary")


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages taken out of their texts, and what is left of
    characters that a cut went through.  Every row stays, and null texts stay null."""

    @F.pandas_udf("string")
    def readable(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield part.map(lambda b: None if b is None else b.decode("utf-8", "ignore"))

    changed = repeated_spans(docs, id_col, text_col).where("n_removed > 0").dropDuplicates(DOC)
    changed = materialize(changed.select(*DOC, readable("kept_bytes").alias("_kept")), "cut-texts")
    same = docs[id_col].eqNullSafe(changed["_id"]) & (_short_mark(docs[text_col]) == changed["_mark"])
    text = F.coalesce(changed["_kept"], docs[text_col]).alias(text_col)
    return docs.join(changed, same, "left").select(*[text if c == text_col else docs[c] for c in docs.columns])

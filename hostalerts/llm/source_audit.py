"""How far the sources of a language differ in the words they use.

Each task counts the terms of the documents it reads before anything is shuffled.  A
language keeps the terms that enough of its documents hold, and numbers them.  A source
is then a sorted array of (term number, count).  Terms are dealt into blocks, and the
sources of a language into tiles, so that one task gets one block for two tiles and
merges the arrays of each unordered pair of sources there: the shorter array is searched
for in the longer, which finds the shared terms and those on one side only.  Both are
priced in both directions.  Terms that neither source has all cost the same, so they are
counted, not visited.

A term's share in a group is ``1 + floor(10^9 (count + 1) / (N + V))`` with N the counts
of all kept terms and V their number.  A group with share p costs ``floor((p - q)² / q)``
against another with share q.  All of this is done in whole numbers.

Defined cases: null texts, languages and sources are empty ones; a group without terms
still has a row for every other source; a language without kept terms costs 0; repeated
rows count each time; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostalerts.llm.terms import LETTERS, term_table
from hostalerts.session import materialize
from hostalerts.shipping import ship_package

GROUP = ["lang", "source"]
#: Terms a task counts before it sends them on.
HELD_TERMS = 1_000_000
#: A task merges at most this many terms of twice this many sources.
BLOCK_TERMS, TILE = 1 << 16, 32


def term_counts(docs: DataFrame) -> DataFrame:
    """Per language, source and term: its occurrences and the documents that hold it."""
    table = term_table(LETTERS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), (every, once) in held.items():
                n = len(every)
                counts = [pa.array(c, pa.int64()) for c in (every.values(), map(once.__getitem__, every))]
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, n), pa.repeat(source, n), pa.array(every, pa.binary()), *counts],
                    [*GROUP, "term", "n", "docs"],
                )
            held.clear()

        size = 0
        for batch in batches:
            for lang, source, text in zip(*batch.columns):
                every, once = held[lang.as_py(), source.as_py()]
                words = text.as_py().translate(table).split()
                size -= len(every)
                every.update(words)
                once.update(set(words))
                size += len(every)
                if size > HELD_TERMS:
                    yield from flush()
                    size = 0
        yield from flush()

    counted = docs.mapInArrow(run, "lang string, source string, term binary, n long, docs long")
    return counted.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: str, total: str) -> Column:
    """A term's share in parts of 10^9.  Decimals hold the product of any two counts."""
    return F.expr(f"1 + (1000000000BD * ({n} + 1)) div {total}")


def cost(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def _shares(counts: np.ndarray, total: int) -> np.ndarray:
    """:func:`share` in long division, three digits at a time, so that nothing overflows."""
    rest, found = counts + 1, 0
    for _ in range(3):
        rest = rest * 1000
        found = found * 1000 + rest // total
        rest = rest % total
    return 1 + found


def _cost(p: np.ndarray, q: np.ndarray) -> int:
    return int(((p - q) ** 2 // q).sum())


def merged(a: tuple, b: tuple) -> tuple[int, int, int]:
    """Cost of a against b and of b against a over the terms that either has, and the
    number of those.  Each side is (sorted term numbers, shares, share of an absent term)."""
    if len(a[0]) > len(b[0]):
        back, forth, union = merged(b, a)
        return forth, back, union
    (ids, p, p0), (others, q, q0) = a, b
    at = np.minimum(np.searchsorted(others, ids), len(others) - 1)
    both = others[at] == ids
    rest = np.ones(len(others), bool)
    rest[at[both]] = False
    sides = [(p[both], q[at[both]]), (p[~both], q0), (p0, q[rest])]
    return sum(_cost(x, y) for x, y in sides), sum(_cost(y, x) for x, y in sides), len(ids) + int(rest.sum())


def merge_tiles(part: pd.DataFrame) -> pd.DataFrame:
    """Merge every pair of sources of which one is in the first and one in the second tile."""
    part = part.sort_values("place")
    sides = []
    for row in part.itertuples():
        total = np.int64(row.total)
        sides.append((np.asarray(row.ids, np.int64), _shares(np.asarray(row.counts, np.int64), total), _shares(np.int64(0), total)))
    low, high = part["low"].iloc[0], part["high"].iloc[0]
    tiles, sources, rows = part["tile"].tolist(), part["source"].tolist(), []
    for i, a in enumerate(sides):
        for j in range(i + 1, len(sides)):
            if (tiles[i], tiles[j]) == (low, high):
                forth, back, union = merged(a, sides[j])
                rows += [(sources[i], sources[j], forth, union), (sources[j], sources[i], back, union)]
    found = pd.DataFrame(rows, columns=["source", "item", "cost", "seen"])
    return found.assign(lang=part["lang"].iloc[0])


def audit_sources(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
    least_docs: int = 3, top: int = 200,
) -> DataFrame:
    """``lang, source, part, item, value, rank``.  In part ``pair`` the items are the other
    sources of the language; in part ``term`` they are the ``top`` terms of which the source
    has more than its language, by their cost."""
    ship_package(docs.sparkSession)
    text_of = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    slim = docs.select(text_of(lang_col).alias("lang"), text_of(source_col).alias("source"), text_of(text_col).cast("binary").alias("text"))
    counts = materialize(term_counts(slim), "term-counts")
    whole = counts.groupBy("lang", "term").agg(F.sum("n").alias("whole"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
    kept = materialize(whole.select("lang", "term", "whole", F.monotonically_increasing_id().alias("id")), "kept-terms")
    found = materialize(counts.join(kept, ["lang", "term"]).select(*GROUP, "term", "id", "n", "whole"), "source-terms")

    langs = kept.groupBy("lang").agg(F.count("*").alias("v"), F.sum("whole").alias("whole_n"))
    sizes = found.groupBy(*GROUP).agg(F.sum("n").alias("group_n"))
    groups = slim.select(*GROUP).distinct().join(sizes, GROUP, "left").join(langs, "lang", "left").na.fill(0)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = groups.select(
        *GROUP, "v", (F.col("group_n") + F.col("v")).alias("total"), (F.col("whole_n") + F.col("v")).alias("whole_total"), place.alias("place")
    )
    groups = materialize(groups.withColumn("tile", F.floor(F.col("place") / TILE).cast("int")), "groups")

    blocks = kept.count() // BLOCK_TERMS + 1
    entry = F.sort_array(F.collect_list(F.struct("id", "n")))
    arrays = found.groupBy(*GROUP, (F.col("id") % blocks).alias("block")).agg(entry.alias("terms"))
    # A source without terms in a block still lacks those that the others have there.
    sides = groups.select(*GROUP, "total", "place", "tile", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    none = F.array().cast("array<bigint>")
    arrays = sides.join(arrays, [*GROUP, "block"], "left").select(
        *sides.columns, F.coalesce("terms.id", none).alias("ids"), F.coalesce("terms.n", none).alias("counts")
    )
    tiles = groups.groupBy("lang").agg(F.max("tile").alias("last"))
    tiled = arrays.join(tiles, "lang")
    tiled = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), "last"))).drop("last")
    tiled = tiled.withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other")).drop("other")
    merges = tiled.groupBy("lang", "block", "low", "high").applyInPandas(
        merge_tiles, "source string, item string, cost long, seen long, lang string"
    )
    merges = merges.groupBy(*GROUP, "item").agg(F.sum("cost").alias("cost"), F.sum("seen").alias("seen"))

    others = groups.select("lang", F.col("source").alias("item"), F.col("total").alias("item_total"))
    pairs = groups.join(others, "lang").where("source <> item").join(merges, [*GROUP, "item"], "left").na.fill(0, ["cost", "seen"])
    absent = pairs.where("v > 0").withColumn("p", share("0", "total")).withColumn("q", share("0", "item_total"))
    priced = absent.select(*GROUP, "item", (F.col("cost") + (F.col("v") - F.col("seen")) * cost("p", "q")).alias("value"))
    priced = priced.unionByName(pairs.where("v = 0").select(*GROUP, "item", F.lit(0).cast("long").alias("value")))

    terms = found.join(groups, GROUP).withColumn("p", share("n", "total")).withColumn("q", share("whole", "whole_total"))
    terms = terms.where("p > q").select(*GROUP, F.col("term").cast("string").alias("item"), cost("p", "q").alias("value"))

    rank = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item"))
    columns = lambda part: (*GROUP, F.lit(part).alias("part"), "item", "value", "rank")
    ranked = priced.withColumn("rank", rank).select(*columns("pair"))
    return ranked.unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top).select(*columns("term")))

"""Near-duplicate detection with one-permutation MinHash.

Texts are sets of distinct five-word shingles.  Equal sets become one node.  One
hash per shingle, dealt to bins, gives a node its sketch; bins left empty borrow from
others.  Nodes that agree in a band of bins meet in a bucket, where all are compared
with one hub, not with each other.  A pair is linked only if the full sets are as
similar as asked.  The hub then leaves its bucket.

A passage that many texts share can fill a bucket with nodes that are not similar
enough.  So nodes of buckets that still hold several components are dealt anew, by
their rarest shingles: two sets that are similar enough must share one of those (see
``rare_postings``), while texts with only a common passage between them do not.  There
further hubs, more each round and from different components, meet the nodes not yet in
their component, until every bucket is down to one component.  So no link between nodes
of a bucket is lost.  Bands are as long as the limit allows: two sets that are just similar
enough share no bucket once in a million cases at most.

One table holds each linked node's component.  New links join components, so only those
are solved, by repeated passing on of the least id between neighbours and their neighbours,
in tables, never on the driver.

Defined cases: words are split at ASCII white space and only A to Z are lowered;
texts of fewer words than a shingle are one shingle; null and empty texts have no
shingle and are linked with nothing; rows equal in id are one document; rows with a
null id are kept and linked with nothing; an empty table gives no rows; other
columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostalerts.llm.rows import keep_rows, text_mark
from hostalerts.llm.shingles import Shingler, band_rows, bands
from hostalerts.session import materialize
from hostalerts.shipping import ship_package

SET = ["n_shingles", "set_a", "set_b"]
#: Sets of one size class differ in size by less than this factor.
SIZE_STEP = 1.02


def sketches(docs: DataFrame, id_col: str, text_col: str, rows: int) -> DataFrame:
    """Per row: _id, _mark, the size and 128-bit digest of its shingle set, its bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            made = []
            for text in batch.column("text"):
                found = shingler(text.as_py())
                a, b = int(found.sum(dtype=np.uint64)), int(np.bitwise_xor.reduce(found * (found | np.uint64(1)))) if len(found) else 0
                made.append((len(found), a - (1 << 63), b - (1 << 63), bands(found, rows) if len(found) else None))
            columns = zip(*made) if made else [[]] * 4
            kinds = [pa.int64()] * 3 + [pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id"), batch.column("_mark"), *map(pa.array, columns, kinds)], ["_id", "_mark", *SET, "bands"]
            )

    slim = docs.select(
        F.col(id_col).cast("long").alias("_id"), text_mark(F.col(text_col)).alias("_mark"), F.col(text_col).cast("binary").alias("text")
    )
    return slim.mapInArrow(run, "_id long, _mark long, n_shingles long, set_a long, set_b long, bands array<long>")


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The (node, hub) pairs whose full shingle sets are ``percent`` similar."""

    @F.pandas_udf("boolean")
    def similar(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for one, other in parts:
            found = []
            for a, b in zip(one, other):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                found.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pd.Series(found, dtype=bool)

    hubs = texts.select(F.col("node").alias("hub"), F.col("shingles").alias("others"))
    return pairs.join(texts, "node").join(hubs, "hub").where(similar("shingles", "others")).select("node", "hub")


def rare_postings(texts: DataFrame, percent: int) -> DataFrame:
    """(bucket, node, side): every node under its rarest shingles that others have too.

    Sets of n and m shingles with ``percent`` of their union in common share at least
    percent / (100 + percent) of n + m.  Whichever order all sets use for their shingles,
    one of the first n - least + 1 is shared.  To know m, sets are dealt into classes of
    nearly equal size, and each pair of classes has buckets of its own.  There the
    smaller sets are on side 0 and the larger on side 1; within a class all are on 2."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["shingles"].map(len).to_numpy() // 8
            of_row = np.repeat(np.arange(len(batch)), sizes)
            found = np.frombuffer(b"".join(batch["shingles"]), np.int64)
            yield pd.DataFrame({"node": batch["node"].to_numpy()[of_row], "n": sizes[of_row], "shingle": found})

    held = materialize(texts.mapInPandas(run, "node long, n long, shingle long"), "shingles")
    shared = held.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    # Shingles without a second holder come first in the order and need no bucket.
    of_node = Window.partitionBy("node")
    place = F.col("n") - F.count("*").over(of_node) + F.row_number().over(of_node.orderBy("holders", "shingle"))
    ranked = held.join(shared, "shingle").select("shingle", "node", "n", place.alias("place")).where(f"place <= n - ({percent} * n + 99) div 100 + 1")

    reach = math.ceil(math.log(100 / percent) / math.log(SIZE_STEP)) + 1
    own = F.floor(F.log("n") / math.log(SIZE_STEP) + 1e-9)
    met = ranked.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.col("own") - reach, F.col("own") + reach)))
    smallest = F.ceil(F.pow(F.lit(SIZE_STEP), F.col("other")) - 0.001)
    met = met.withColumn("smallest", smallest).where(f"place <= n - ({percent} * (n + smallest) + {99 + percent}) div {100 + percent} + 1")
    side = F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1)
    return met.select(F.xxhash64("shingle", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"), "node", side.alias("side"))


def with_components(posted: DataFrame, label: DataFrame | None) -> DataFrame:
    """``posted`` with each node's component so far, at first the node itself."""
    if label is None:
        return posted.withColumn("component", F.col("node"))
    return posted.join(label, "node", "left").withColumn("component", F.coalesce("component", "node"))


def undecided(members: DataFrame) -> DataFrame:
    """The members of buckets in which nodes of different components can still meet."""
    held = members.groupBy("bucket").agg(*[f(c).alias(f"{n}_{c}") for c in ("component", "side") for n, f in (("least", F.min), ("most", F.max))])
    several = held.where("least_component <> most_component AND (least_side <> most_side OR most_side = 2)")
    return members.join(several, "bucket", "left_semi")


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an edge (a, b); a component is its least node."""
    both = edges.union(edges.select("b", "a"))
    label = materialize(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("component")).withColumnRenamed("a", "node"), "labels")
    while True:
        # The least label among neighbours, then the label of that label.
        near = both.join(label, both["b"] == label["node"]).groupBy("a").agg(F.min("component").alias("near"))
        least = label.join(near, label["node"] == near["a"]).select("node", "component", F.least("component", "near").alias("least"))
        onward = label.select(F.col("node").alias("least"), F.col("component").alias("onward"))
        passed = materialize(
            least.join(onward, "least", "left").select("node", F.least("least", "onward").alias("component"), F.col("component").alias("was")), "labels"
        )
        label = passed.select("node", "component")
        if passed.where("component <> was").isEmpty():
            return label


def joined(label: DataFrame | None, links: DataFrame) -> DataFrame:
    """``label`` after new links between nodes (a, b) of different components."""
    for end in ("a", "b"):
        named = with_components(links.withColumnRenamed(end, "node"), label)
        links = named.drop("node").withColumnRenamed("component", end)
    step = components(materialize(links.select("a", "b").distinct(), "links"))
    if label is None:
        return step
    onward = step.select(F.col("node").alias("component"), F.col("component").alias("onward"))
    moved = label.join(onward, "component", "left").select("node", F.coalesce("onward", "component").alias("component"))
    return materialize(moved.union(step.join(label, "node", "left_anti").select("node", "component")), "labels")


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """Per document: _id, _mark, n_shingles, component_id (the least id that links
    reach) and kept (whether that is its own)."""
    ship_package(docs.sparkSession)
    rows = materialize(sketches(docs, id_col, text_col, band_rows(percent)), "sketches")
    nodes = rows.where("n_shingles > 0 AND _id IS NOT NULL").groupBy(*SET).agg(F.min("_id").alias("node"), F.first("bands").alias("bands"))
    posted = nodes.select("node", F.explode("bands").alias("bucket"), F.lit(2).alias("side"))
    shared = posted.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    posted = materialize(posted.join(shared, "bucket"), "buckets")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            held = [shingler(text.as_py()).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(held, pa.binary())], ["node", "shingles"])

    wanted = posted.select("node").distinct()
    texts = docs.select(F.col(id_col).cast("long").alias("node"), F.col(text_col).cast("binary").alias("text")).join(wanted, "node", "left_semi")
    texts = materialize(texts.mapInArrow(sets, "node long, shingles binary").dropDuplicates(["node"]), "shingle-sets")

    label, turn = None, 0
    while not posted.isEmpty():
        members = with_components(posted, label)
        lot = F.pmod(F.xxhash64("component", F.lit(turn)), F.lit(16 ** min(turn, 8)))
        hubs = members.groupBy("bucket", "side", lot.alias("lot")).agg(F.min(F.struct("node", "component")).alias("first"))
        hubs = materialize(hubs.select("bucket", F.col("side").alias("hub_side"), F.col("first.node").alias("hub"), F.col("first.component").alias("hub_component")), "hubs")
        met = members.join(hubs, "bucket").where("component <> hub_component AND (side <> hub_side OR side = 2)")
        pairs = met.select(F.least("node", "hub").alias("node"), F.greatest("node", "hub").alias("hub")).distinct()
        found = materialize(confirmed(pairs, texts, percent), "confirmed")
        if not found.isEmpty():
            label = joined(label, found.select(F.col("node").alias("a"), F.col("hub").alias("b")))
        # A hub has met every other member that it could be linked with, so it leaves.
        left = undecided(with_components(posted.join(hubs.select("bucket", F.col("hub").alias("node")), ["bucket", "node"], "left_anti"), label))
        if turn == 0:
            rest = texts.join(left.select("node").distinct(), "node", "left_semi")
            left = undecided(with_components(rare_postings(rest, percent), label))
        posted = materialize(left.select("bucket", "node", "side"), "buckets")
        turn += 1

    named = nodes.select(*SET, "node")
    if label is not None:
        named = named.join(label, "node", "left").withColumn("node", F.coalesce("component", "node"))
    result = rows.drop("bands").join(named.select(*SET, F.col("node").alias("class")), SET, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("class")).otherwise(F.col("_id"))
    component = F.when(F.col("_id").isNotNull(), component)
    return result.select("_id", "_mark", "n_shingles", component.alias("component_id")).withColumn("kept", F.coalesce(F.col("component_id") == F.col("_id"), F.lit(True)))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """``docs`` with one document of each group of near copies."""
    kept = near_groups(docs, id_col, text_col, percent).where("kept").select("_id", "_mark")
    return keep_rows(docs, kept, id_col, text_col)

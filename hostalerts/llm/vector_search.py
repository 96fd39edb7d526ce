"""Approximate nearest neighbours with a permutation index.

A vector is represented by the order of its nearest pivots and posted in the
inverted file of the nearest one.  A query opens the files of its own nearest pivots,
ranks what is posted there by the footrule distance between the two orders, and
compares the best tenth exactly, by inner product in double precision.

Pivots are a bounded sample; every vector is posted.  How many files a query must open
depends on the vectors: the defaults find nine in ten of the true neighbours among
vectors with hardly any clusters; where there are clusters, a tenth of the files is
enough.  Files lie together in blocks of bounded size, and one that is larger (many equal
vectors, say) is dealt to several.  A task answers a bounded number of queries from a
block, all at once, each with its best there.

Defined cases: vectors that are null, zero, of another length than most, or hold a
null or non-finite component take no part, as query or candidate; equal scores go by
id; a query with fewer candidates than asked for gets them all; rows repeating an id
are candidates of their own; an empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostalerts.shipping import ship_package

MIN_PIVOTS, MAX_PIVOTS = 128, 4096
ORDERED = 64
# Vectors of a block, queries that meet it in one task, and pairs ranked at once there.
MAX_BLOCK, MAX_QUERIES, AT_ONCE = 65_536, 16_384, 2**23
# A query meets, and compares exactly, this many vectors or all there are.
LEAST = 2000


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Ids and vectors (as doubles) that can take part."""
    doubles = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), doubles.alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & sound)
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (common["n"] if common else 0))


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, count: int) -> np.ndarray:
    """Each vector's ``count`` nearest pivots by angle, nearest first."""
    near = -(vectors @ pivots.T)
    count = min(count, len(pivots))
    top = np.argpartition(near, count - 1, axis=1)[:, :count] if count < len(pivots) else np.tile(np.arange(count), (len(vectors), 1))
    return np.take_along_axis(top, np.take_along_axis(near, top, 1).argsort(1, kind="stable"), 1)


def footrule(places: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """Summed differences of rank between vectors' ``orders`` of pivots and those of queries,
    as vectors x queries.  ``places`` has each pivot's rank for each query; a pivot missing in
    an order ranks last."""
    last = orders.shape[1]
    far = np.full((len(orders), places.shape[1]), -last * (last - 1) // 2, np.int16)
    for rank in range(last):
        # The second term adds up to the query's own pivots that the vector's order lacks.
        far += (np.abs(places - rank) + places)[orders[:, rank]]
    return far


def first_copies(held: pd.DataFrame, k: int) -> pd.DataFrame:
    """``held`` without the copies of a vector that cannot be among any query's ``k`` nearest,
    since equal scores go by id."""
    return held[held.groupby(held["vector"].map(bytes))["vec_id"].rank("dense") <= k + 1]


def best_of_block(queries: pd.DataFrame, held: pd.DataFrame, pivots: int, k: int, share: float) -> pd.DataFrame:
    """Each query's ``k`` nearest vectors of a block: of those in the files it opens, the
    ``share`` of the block that is nearest by footrule is compared exactly, and all that is
    almost equal to the query."""
    held = held.sort_values("file")
    ids, matrix, orders = held["vec_id"].to_numpy(), np.stack(held["vector"]), np.stack(held["pivots"])
    files, starts = np.unique(held["file"], return_index=True)
    by_id = ids.argsort(kind="stable").argsort()
    asked, vectors, near = queries["query_id"].to_numpy(), np.stack(queries["vector"]), np.stack(queries["pivots"])
    last, count = orders.shape[1], len(asked)
    places = np.empty((pivots, count), np.int16)
    places[near.T, np.arange(count)] = np.arange(pivots)[:, None]
    unopened = np.iinfo(np.int16).max
    far = np.full((len(ids), count), unopened, np.int16)
    for file, start, end in zip(files, starts, [*starts[1:], len(ids)]):
        opening = np.flatnonzero(places[file] < queries["opened"].to_numpy())
        far[start:end, opening] = footrule(np.minimum(places[:, opening], last), orders[start:end])
    far[ids[:, None] == asked] = unopened
    # One number for distance and id, so that equal distances go by id.
    keys = far.T.astype(np.int64) * len(ids) + by_id
    rows_by_id = by_id.argsort()

    def nearest_of(some: np.ndarray, compared: int) -> Iterator[pd.DataFrame]:
        """Of queries ``some``, the nearest among the ``compared`` first by footrule."""
        step = max(1, 2**22 // (compared * matrix.shape[1]))
        for part in (some[i : i + step] for i in range(0, len(some), step)):
            rows = rows_by_id[np.sort(np.partition(keys[part], compared - 1, axis=1)[:, :compared] % len(ids), axis=1)]
            scores = np.einsum("qvd,qd->qv", matrix[rows], vectors[part])
            scores[far[rows, part[:, None]] == unopened] = -np.inf
            top = (-scores).argsort(axis=1, kind="stable")[:, :k]
            found, there = np.take_along_axis(rows, top, 1), np.isfinite(np.take_along_axis(scores, top, 1))
            exact = (matrix[found] * vectors[part][:, None]).sum(2)
            of = np.broadcast_to(asked[part][:, None], found.shape)
            yield pd.DataFrame({"query_id": of[there], "vec_id": ids[found][there], "score": exact[there]})

    usual = min(len(ids), max(k, math.ceil(share * len(ids))))
    # Orders cannot rank vectors that are almost equal: those are all compared.
    alike = (far <= last * (last + 1) // 8).sum(0)
    crowded = alike > usual
    return pd.concat([*nearest_of(np.flatnonzero(~crowded), usual), *nearest_of(np.flatnonzero(crowded), max(usual, int(alike.max())))])


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    files: float = 0.7,
    reranked: float = 0.1,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """For each query its ``k`` nearest other vectors: query_id, rank, vec_id, score.

    ``files`` is the share of pivots whose files a query opens; ``reranked`` is the
    share of the vectors that are compared exactly, at least :data:`LEAST`.
    """
    base, asked = usable(vectors, id_col, vector_col), usable(queries, id_col, vector_col)
    spark = vectors.sparkSession
    total = base.count()
    wanted = min(MAX_PIVOTS, max(MIN_PIVOTS, round(2 * total ** (1 / 3))))
    drawn = base.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(2 * wanted).collect()
    pivots = np.unique(np.array([r["vector"] for r in drawn] or np.zeros((0, 1))), axis=0)
    if len(pivots):
        pivots = pivots[np.random.default_rng(0).permutation(len(pivots))]
        pivots /= np.linalg.norm(pivots, axis=1)[:, None]
        # One pivot for vectors that are almost equal: more would tell nothing about the others.
        pivots = pivots[~np.triu(pivots @ pivots.T > 0.9, 1).any(0)][:wanted]
    asked = asked.where(F.size("vector") == pivots.shape[1])
    ship_package(spark)
    shared = spark.sparkContext.broadcast(pivots)

    def order(batches: Iterator[pd.DataFrame], count: int) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch) and len(shared.value):
                yield batch.assign(pivots=list(nearest_pivots(np.stack(batch["vector"]), shared.value, count).astype(np.int16)))

    ordered = "vec_id long, vector array<double>, pivots array<short>"
    posted = base.mapInPandas(lambda b: order(b, ORDERED), ordered).withColumn("file", F.col("pivots")[0].cast("int"))
    sizes = np.zeros(max(1, len(pivots)), np.int64)
    for row in posted.groupBy("file").count().collect():  # a row a pivot
        sizes[row["file"]] = row["count"]
    # Files stand one after the other and are cut into blocks.
    block, ends = min(MAX_BLOCK, max(256, total // 16)), sizes.cumsum()
    first = (ends - sizes) // block
    final = np.maximum(first, (ends - 1) // block)
    opened = math.ceil(files * len(pivots))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A query goes to every block of its files, and opens more until it has met enough."""
        for batch in order(batches, len(pivots)):
            rows = []
            for query, vector, near in zip(batch["vec_id"], batch["vector"], batch["pivots"]):
                enough = max(opened, 1 + int(np.searchsorted(sizes[near].cumsum(), max(LEAST, 2 * k), side="right")))
                blocks = {b for f in near[:enough] if sizes[f] for b in range(first[f], final[f] + 1)}
                rows += [(query, vector, near, enough, b) for b in sorted(blocks)]
            yield pd.DataFrame(rows, columns=["query_id", "vector", "pivots", "opened", "block"])

    share = max(reranked, LEAST / max(1, total))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(held):
            held = first_copies(held, k)
            step = max(1, AT_ONCE // len(held))
            parts = (asked.iloc[i : i + step] for i in range(0, len(asked), step))
            found = [best_of_block(part, held, len(shared.value), k, share) for part in parts] or found
        return pd.concat(found)

    groups = -(-asked.count() // MAX_QUERIES) or 1
    start, spread = (F.lit(x.tolist())[F.col("file")] for x in (first, final - first + 1))
    held = posted.withColumn("block", (start + F.pmod(F.xxhash64("vec_id"), spread)).cast("int"))
    held = held.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    sent = asked.mapInPandas(route, "query_id long, vector array<double>, pivots array<short>, opened int, block int")
    sent = sent.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(groups)).cast("int"))
    found = (
        sent.groupBy("block", "part")
        .cogroup(held.groupBy("block", "part"))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

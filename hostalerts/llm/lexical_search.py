"""Ranked lexical search with an exact ball tree for inner products.

A document is a sparse vector with one weight for each term, and so is a query; a score
is their inner product.  Terms that no query holds add nothing, so they are left out.

Each task puts the documents it reads into ball trees.  A node knows the centroid of its
documents and a radius around it that holds them all.  A query's inner product with any
of them is at most that with the centroid plus its own length times the radius.  A query
visits nodes by that bound, greatest first, and stops when the bound falls below the
worst of the best documents found so far.  Bounds are rounded up by more than floating
point can lose.  Leaves are scored in whole numbers, so results are exact.

Queries are taken in blocks with a bounded number of terms.  The documents are read once
for each block, and only a block's terms and weights travel to the tasks.

Defined cases: null and empty texts have no terms, are never found and find nothing; equal
scores are ranked by document id; repeated queries are one; queries equal in id but not in
text are ranked apart; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostalerts.llm.terms import LETTERS_AND_DIGITS, term_table
from hostalerts.session import materialize
from hostalerts.shipping import ship_package

TERMS = term_table(LETTERS_AND_DIGITS)
#: A block of queries ends when it holds this many terms.
BLOCK_TERMS = 20_000
LEAF, TREE = 32, 4096


def query_blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple]]:
    """Lists of (id, term counts), each with ``BLOCK_TERMS`` terms or a single query more."""
    block, held = [], 0
    for name, text in queries.select(id_col, F.col(text_col).cast("binary")).distinct().toLocalIterator():
        terms = Counter(bytes(text or b"").translate(TERMS).split())
        if terms:
            block.append((name, terms))
            held += len(terms)
        if held >= BLOCK_TERMS:
            yield block
            block, held = [], 0
    if block:
        yield block


def term_vectors(docs: DataFrame, place: dict[bytes, int]) -> DataFrame:
    """Per document: its number of terms, and places and counts of those in ``place``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, places, counts = [], [], []
            for text in batch.column("text"):
                words = (text.as_py() or b"").translate(TERMS).split()
                found = Counter(map(place.get, words))
                found.pop(None, None)
                sizes.append(len(words))
                places.append(list(found))
                counts.append(list(found.values()))
            kinds = (pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()))
            made = [pa.array(x, k) for x, k in zip((sizes, places, counts), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *made], ["doc", "size", "places", "counts"])

    return docs.mapInArrow(run, "doc long, size long, places array<int>, counts array<int>")


class BallTree:
    """Sparse vectors (rows from ``starts`` on) in a tree of balls."""

    def __init__(self, starts: np.ndarray, places: np.ndarray, weights: np.ndarray, width: int):
        self.starts, self.places, self.weights, self.width = starts, places, weights, width
        self.ends = np.append(starts[1:], len(places))
        self.squares = np.add.reduceat(weights.astype(float) ** 2, starts)
        self.centres: list[np.ndarray] = []
        self.radii: list[float] = []
        self.members: list[np.ndarray | None] = []
        self.children: list[tuple[int, int] | None] = []
        self._grow(np.arange(len(starts)))

    def dot(self, rows: np.ndarray, vector: np.ndarray) -> np.ndarray:
        """Inner products of rows with a full vector."""
        at, firsts = self._entries(rows)
        return np.add.reduceat(self.weights[at] * vector[self.places[at]], firsts)

    def _entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.ends[rows] - self.starts[rows]
        firsts = np.cumsum(sizes) - sizes
        return np.arange(sizes.sum()) + np.repeat(self.starts[rows] - firsts, sizes), firsts

    def _distances(self, rows: np.ndarray, point: np.ndarray) -> np.ndarray:
        return np.maximum(self.squares[rows] - 2 * self.dot(rows, point) + point @ point, 0)

    def _row(self, row: int) -> np.ndarray:
        part = slice(self.starts[row], self.ends[row])
        return np.bincount(self.places[part], self.weights[part], self.width)

    def _grow(self, rows: np.ndarray) -> int:
        """Add the node of these rows and all below it; its number."""
        node = len(self.radii)
        at, _ = self._entries(rows)
        centre = np.bincount(self.places[at], self.weights[at], self.width) / len(rows)
        distances = self._distances(rows, centre)
        self.centres.append(centre)
        # Each square is off by a few parts in 10^16 of the greatest square at most.
        slack = 1e-12 * (self.squares[rows].max() + centre @ centre)
        self.radii.append(math.sqrt(distances.max() + slack))
        self.members.append(rows)
        self.children.append(None)
        if len(rows) > LEAF:
            # Rows go to the nearer of two that lie far apart, half of them to each.
            one = self._row(rows[distances.argmax()])
            from_one = self._distances(rows, one)
            lean = from_one - self._distances(rows, self._row(rows[from_one.argmax()]))
            order = rows[np.argsort(lean, kind="stable")]
            half = len(rows) // 2
            self.members[node] = None
            self.children[node] = (self._grow(order[:half]), self._grow(order[half:]))
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and node, a number that no score of the node's rows exceeds."""
        lengths = np.sqrt((queries**2).sum(1))
        found = queries @ np.array(self.centres).T + np.outer(lengths, self.radii)
        return found * (1 + 1e-9) + 1


def search_tree(tree: BallTree, docs: np.ndarray, query: np.ndarray, bounds: np.ndarray, best: list, k: int) -> None:
    """Bring ``best``, a heap of at most ``k`` (score, -document), up to date."""
    open_nodes = [(-bounds[0], 0)]
    while open_nodes:
        bound, node = heapq.heappop(open_nodes)
        if len(best) == k and -bound < best[0][0]:
            return
        if tree.children[node]:
            for child in tree.children[node]:
                heapq.heappush(open_nodes, (-bounds[child], child))
            continue
        rows = tree.members[node]
        scores = tree.dot(rows, query)
        good = scores >= best[0][0] if len(best) == k else scores > 0
        for score, doc in zip(scores[good].tolist(), docs[rows[good]].tolist()):
            if len(best) < k:
                heapq.heappush(best, (score, -doc))
            else:
                heapq.heappushpop(best, (score, -doc))


def search(
    docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
    query_id_col: str = "item_id", query_text_col: str = "text",
) -> DataFrame:
    """The ``k`` best documents of each query: ``item_id, rank, doc_id, score``.

    With N documents that hold terms, L terms in all and df documents that hold a term,
    the term weighs ``floor(1000 ln((2N + 2) / (2df + 1)))``.  A document of n terms that
    holds it tf times counts ``10^9 tf / (1000 tf + 12 m)``, m = 75 + 25 n N / L."""
    spark = docs.sparkSession
    ship_package(spark)
    slim = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("binary").alias("text")).where("doc IS NOT NULL")
    found = None
    for block in query_blocks(queries, query_id_col, query_text_col):
        part = materialize(_search_block(slim, block, k, queries.schema[query_id_col].dataType.simpleString()), "found")
        found = part if found is None else found.unionByName(part)
    if found is None:
        kind = queries.schema[query_id_col].dataType.simpleString()
        return spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    return found


def _search_block(slim: DataFrame, block: list[tuple], k: int, id_type: str) -> DataFrame:
    names = [name for name, _ in block]
    place = {term: i for i, term in enumerate(sorted(set(chain.from_iterable(terms for _, terms in block))))}
    vectors = materialize(term_vectors(slim, place), "term-vectors")
    n_docs, n_terms = vectors.where("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    holders = np.zeros(len(place), np.int64)
    # One row for each of the block's terms at most.
    for at, held in vectors.select(F.explode("places").alias("at")).groupBy("at").count().collect():
        holders[at] = held
    weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holders + 1))).astype(np.int64)
    wanted = [([place[t] for t in terms], list(terms.values())) for _, terms in block]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        exact = np.zeros((len(wanted), len(weight)), np.int64)
        for row, (places, counts) in zip(exact, wanted):
            row[places] = weight[places] * counts
        rounded = exact.astype(float)
        best: list[list] = [[] for _ in wanted]
        for batch in batches:
            for start in range(0, len(batch), TREE):
                part = batch.iloc[start : start + TREE]
                docs, sizes = part["doc"].to_numpy(), part["places"].map(len).to_numpy()
                tf = np.concatenate(part["counts"].to_numpy()).astype(np.int64)
                m = 75 + 25 * part["size"].to_numpy() * n_docs // n_terms
                weights = 1_000_000_000 * tf // (1000 * tf + 12 * np.repeat(m, sizes))
                tree = BallTree(np.cumsum(sizes) - sizes, np.concatenate(part["places"].to_numpy()), weights, len(weight))
                for query, bounds, held in zip(exact, tree.bounds(rounded), best):
                    search_tree(tree, docs, query, bounds, held, k)
        rows = [(i, score, -doc) for i, held in enumerate(best) for score, doc in held]
        yield pd.DataFrame(rows, columns=["query", "score", "doc_id"])

    found = vectors.where(F.size("places") > 0).mapInPandas(run, "query int, score long, doc_id long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    named = slim.sparkSession.createDataFrame(list(enumerate(names)), f"query int, item_id {id_type}")
    return ranked.join(F.broadcast(named), "query").select("item_id", "rank", "doc_id", "score")

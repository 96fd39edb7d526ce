"""Quality grades by ordinal regression on hashed text.

Documents are rated in grades: 0 toxic, 1 poor, 2 good.  One set of weights over
hashed features gives a document its score, and ordered thresholds cut the score
into grades: the chance of a grade above ``k`` is the logistic function of score
minus threshold ``k``.  Features are the document's distinct words and coarse
measures of its form (shouting, separators, repetition, length).

Defined cases: null and empty texts have features of their own; words seen in fewer
than three rated documents weigh nothing; with fewer than two grades to learn from,
every document gets the only grade there is, or the best; rows are judged one by one
and keep their columns.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from hostalerts.llm.memory import Memory
from hostalerts.shipping import ship_package

BUCKETS = 1 << 22
GRADES = 3
EDGES = ".,;:!?\"'()[]|"


def word_bucket(word: str) -> int:
    return zlib.crc32(word.lower().strip(EDGES).encode()) % BUCKETS


def form(text: str, words: list[str], distinct: int) -> list[int]:
    """Buckets of the coarse measures, each on a scale of its own."""
    n = max(1, len(words))
    shares = {
        "upper": sum(map(str.isupper, words)) / n,
        "shout": text.count("!") / n,
        "bars": text.count("|") / n,
        "digits": sum(map(str.isdigit, words)) / n,
        "distinct": distinct / n,
        "long": min(1.0, len(text) / n / 40),
    }
    found = [f"{name} {min(10, round(10 * share))}" for name, share in shares.items()]
    return [zlib.crc32(f"\n{x}".encode()) % BUCKETS for x in [*found, f"size {int(math.log2(n + 1))}"]]


class GradeModel:
    """Weights by bucket and the thresholds between grades."""

    def __init__(self, features: list[np.ndarray], grades: np.ndarray, rounds: int = 150, decay: float = 2e-4, shrink: float = 3e-3):
        sizes = np.array([len(f) for f in features], np.int64)
        buckets, at, seen = np.unique(np.concatenate(features or [np.zeros(0, np.int64)]), return_inverse=True, return_counts=True)
        rows = np.repeat(np.arange(len(features)), sizes)
        common = seen[at] >= 3
        at, rows = at[common], rows[common]
        w, theta = np.zeros(len(buckets)), np.array([-3.0, -1.5])
        present = sorted(set(grades.tolist()))
        self.only = None if len(present) > 1 else (present or [GRADES - 1])[0]
        above = np.stack([grades > k for k in range(GRADES - 1)], 1) if len(grades) else np.zeros((0, 2), bool)
        m, v, mt, vt = np.zeros_like(w), np.zeros_like(w), np.zeros_like(theta), np.zeros_like(theta)
        for step in range(1, 1 + rounds * (self.only is None)):
            score = np.bincount(rows, w[at], len(features))
            error = (1 / (1 + np.exp(theta - score[:, None])) - above) / len(features)
            slope = np.bincount(at, error.sum(1)[rows], len(w)) + decay * w
            tilt = -error.sum(0)
            m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
            mt, vt = 0.9 * mt + 0.1 * tilt, 0.99 * vt + 0.01 * tilt**2
            fair, fair2 = 1 - 0.9**step, 1 - 0.99**step
            w -= 0.05 * (m / fair) / (np.sqrt(v / fair2) + 1e-6)
            # Words that tell little lose their weight, or many of them outweigh a telling one.
            w = np.sign(w) * np.maximum(np.abs(w) - shrink, 0)
            theta = np.sort(theta - 0.05 * (mt / fair) / (np.sqrt(vt / fair2) + 1e-6))
        weighty = (seen >= 3) & (np.abs(w) > 1e-4)
        self.weights = dict(zip(buckets[weighty].tolist(), w[weighty].tolist()))
        self.theta = theta

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Chances of a grade above 0 and above 1."""
        if self.only is not None:
            return np.tile([float(self.only > 0), float(self.only > 1)], (len(scores), 1))
        return 1 / (1 + np.exp(self.theta - scores[:, None]))


def _features(text: str | None) -> np.ndarray:
    words = (text or "").split()
    distinct = set(words)
    return np.unique([*map(word_bucket, distinct), *form(text or "", words, len(distinct))])


def fit_grades(rated: DataFrame, text_col: str = "text", grade_col: str = "grade", sample: int = 8000) -> GradeModel:
    """Learn from at most ``sample`` rated documents, drawn by the hash of their whole
    row, so documents of one text, or of none, enter one by one where the rows carry an
    id.  Equal rows count once.  Only their features come to the driver."""
    ship_package(rated.sparkSession)
    lot = F.xxhash64(*rated.drop(grade_col).columns)
    rated = rated.where(F.col(grade_col).isNotNull()).select(
        lot.alias("lot"), F.col(text_col).alias("text"), F.col(grade_col).cast("long").alias("grade")
    )
    share = min(1.0, sample / max(1, rated.count()))
    drawn = rated.where(F.pmod("lot", F.lit(1_000_003)) < share * 1_000_003).distinct()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(features=[_features(t) for t in batch["text"]]).drop(columns="text")

    schema = StructType().add("lot", LongType()).add("grade", LongType()).add("features", ArrayType(LongType()))
    rows = drawn.mapInPandas(run, schema).orderBy("lot", "grade").limit(sample).toPandas()
    return GradeModel([np.asarray(f) for f in rows["features"]], rows["grade"].to_numpy(np.int64))


def grade(docs: DataFrame, model: GradeModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``expected_grade`` (0 to 2), ``p_not_toxic`` and ``p_good``."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = ["expected_grade", "p_not_toxic", "p_good"]

    def chances(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = shared.value.weights
        # Words can share a bucket, which counts once in a document.
        bucket = Memory(lambda word: b if (b := word_bucket(word)) in weights else -1, limit=50_000)
        for batch in batches:
            scores = []
            for text in batch:
                text = text.as_py() or ""
                words = text.split()
                distinct = set(words)
                found = {*map(bucket.__getitem__, distinct), *form(text, words, len(distinct))}
                scores.append(math.fsum(weights.get(b, 0.0) for b in found))
            tails = shared.value.tails(np.array(scores))
            yield pa.StructArray.from_arrays([pa.array(tails.sum(1)), pa.array(tails[:, 0]), pa.array(tails[:, 1])], added)

    # Only texts go to Python and only their grades come back.  Marked so that a filter
    # on a grade does not have the text judged a second time.
    judged = F.arrow_udf(chances, ", ".join(f"{name} double" for name in added)).asNondeterministic()
    graded = docs.withColumn("_grades", judged(F.col(text_col)))
    kept = [c for c in docs.columns if c not in added]
    return graded.select(*kept, *[F.col("_grades")[name].alias(name) for name in added])


def rated_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with their grade: 0 where toxic, 1 where poor, else 2."""
    rating = labels.where("doc_id IS NOT NULL AND (quality IS NOT NULL OR toxic IS NOT NULL)").select(
        "doc_id", F.expr("CASE WHEN toxic = 1 THEN 0 WHEN quality = 0 THEN 1 ELSE 2 END").alias("grade")
    )
    return docs.select("doc_id", "text").join(rating, "doc_id")

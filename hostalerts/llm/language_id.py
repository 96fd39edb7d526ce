"""Language identification by cross-parsing.

For each language a suffix automaton holds every substring of a sample of its
texts.  A text is parsed greedily into the longest phrases that occur in the
sample; the closer the language, the longer the phrases.  The number of phrases
times the logarithm of the sample's length estimates the text's code length, and
the language with the shortest code wins.

Automata are small dense tables, each over its own language's characters.  Where a
script has more of these than a table has columns, rare ones share a column with common
ones.  Many texts are parsed at once, a character of each per step.  Long texts are
parsed in stretches, all of them counted.

Defined cases: ``und`` for null texts and texts without a letter, and when there is
nothing to learn from; ties go to the alphabetically first language; rows are judged
one by one and keep all their columns.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from hostalerts.shipping import ship_package

LETTER = re.compile(r"[^\W\d_]")
STRETCH = 256
ALPHABET = 64
NEW_PHRASE = 1 << 30


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring of ``codes``."""
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for code in codes:
        state = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and code not in steps[at]:
            steps[at][code] = state
            at = link[at]
        if at >= 0:
            target = steps[at][code]
            if length[at] + 1 == length[target]:
                link[state] = target
            else:
                twin = len(steps)
                steps.append(dict(steps[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and steps[at].get(code) == target:
                    steps[at][code] = twin
                    at = link[at]
                link[target] = link[state] = twin
        last = state
    return steps


def code_points(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32), (1 << 16) - 1).astype(np.uint16)


class Phrases:
    """The substrings of one language's sample, for parsing many texts at once."""

    def __init__(self, sample: str):
        points = code_points(sample)
        by_count = [p for p, _ in Counter(points.tolist()).most_common()]
        self.code = np.ones(1 << 16, np.uint8)  # 0 pads, 1 is a character that the sample lacks
        self.code[by_count] = 2 + np.arange(len(by_count)) % (ALPHABET - 2)
        steps = suffix_automaton(self.code[points].tolist())
        if len(steps) * ALPHABET >= NEW_PHRASE:
            raise ValueError("the sample is too long")
        table = np.zeros((len(steps), ALPHABET), np.int32)
        for state, after in enumerate(steps):
            table[state, list(after)] = list(after.values())
        table *= ALPHABET
        table = np.where(table == 0, table[0] | NEW_PHRASE, table)
        table[:, 0] = 0
        self.table = table.ravel()
        self.bits = math.log2(len(points) + 2)

    def count(self, grid: np.ndarray, used: np.ndarray) -> np.ndarray:
        """Phrases in each column of ``grid``, whose cells outside ``used`` are padding."""
        state = np.zeros(grid.shape[1], np.int32)
        phrases = np.ones(grid.shape[1], np.int32)
        for step in self.code[grid] * used:
            state = self.table[state + step]
            phrases += state >> 30
            state &= NEW_PHRASE - 1
        return phrases


class LanguageModel:
    """Sample texts of several languages."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        self.phrases = [Phrases(samples[language]) for language in self.languages]

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Estimated bits of each text in each language."""
        points = [code_points(t) for t in texts]
        sizes = np.array([len(p) for p in points])
        lanes = np.maximum(1, -(-sizes // STRETCH))
        first = np.cumsum(lanes) - lanes
        grid, used = np.zeros(lanes.sum() * STRETCH, np.uint16), np.zeros(lanes.sum() * STRETCH, bool)
        places = np.arange(sizes.sum()) + np.repeat(first * STRETCH - (np.cumsum(sizes) - sizes), sizes)
        grid[places], used[places] = np.concatenate(points), True
        grid, used = (np.ascontiguousarray(x.reshape(-1, STRETCH).T) for x in (grid, used))
        return np.stack([np.add.reduceat(p.count(grid, used), first) * p.bits for p in self.phrases], axis=1)


def fit_languages(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_pieces: int = 60, piece_chars: int = 1000
) -> LanguageModel:
    """Learn from up to ``sample_pieces`` pieces of ``piece_chars`` characters of each
    language.  About twice as many different texts are drawn by their hash.  Whole texts
    are cut into pieces; each text gives a piece from anywhere in it, then further ones
    if there is room."""
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("mark")
    )
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.approx_count_distinct("mark").alias("n")).collect()}
    if not counts:
        return LanguageModel({})
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, 2 * sample_pieces / n)])
    lot = F.pmod("mark", F.lit(1_000_003)) / F.lit(1_000_003.0)
    drawn = known.where(lot < share[F.col("lang")]).dropDuplicates(["lang", "mark"])
    cut = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{piece_chars}}}"), F.lit(0))
    pieces = drawn.select("lang", "mark", F.posexplode(cut).alias("at", "piece")).withColumn("lot", F.xxhash64("mark", "at"))
    turn = F.row_number().over(Window.partitionBy("lang", "mark").orderBy("lot", "at"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("turn", "lot", "mark", "at"))
    chosen = pieces.withColumn("turn", turn).withColumn("place", place).where(F.col("place") <= sample_pieces)
    samples: dict[str, list[str]] = {}
    for row in sorted(chosen.select("lang", "place", "piece").collect()):
        samples.setdefault(row["lang"], []).append(row["piece"])
    return LanguageModel({lang: "\n".join(pieces) for lang, pieces in samples.items()})


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the share by which the winner's
    code is shorter than the runner-up's."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = StructType(docs.drop("lang_pred", "score").schema.fields).add("lang_pred", StringType()).add("score", DoubleType())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                texts = [t if isinstance(t, str) else "" for t in part[text_col]]
                best, score = np.array(["und"] * len(part), object), np.zeros(len(part))
                judged = np.array([bool(model.languages and LETTER.search(t)) for t in texts], bool)
                if judged.any():
                    bits = model.code_lengths([t for t, j in zip(texts, judged) if j])
                    best[judged] = np.array(model.languages, object)[bits.argmin(axis=1)]
                    ranked = np.sort(bits, axis=1)
                    score[judged] = 1 - ranked[:, 0] / ranked[:, 1] if bits.shape[1] > 1 else 1.0
                yield part.drop(columns=["lang_pred", "score"], errors="ignore").assign(lang_pred=best, score=score)

    return docs.mapInPandas(run, schema)

"""URL filtering: explicit host and path rules, and a character model for the rest.

Two variable-order Markov models learn the characters of accepted and of rejected
URLs.  A character's probability mixes every context length up to ``ORDER``, the
longer the more often its context was seen.  A URL is blocked when its rejected
model explains it better than its accepted one by more than a threshold, per
character.  The threshold is set on URLs held back from training.  Characters are
counted over all ruled URLs, and the counts are joined to the URLs to be judged, so
neither has to fit one machine.

Defined cases: null and odd URLs have an empty host and path and fit no rule; they
are allowed, as is everything unruled when either model has nothing to learn from;
rows are judged one by one and keep their columns; of equally long rules the first
wins.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostalerts.session import materialize

ORDER = 4
VERDICTS = ("allow", "block")
UNIT = 1 << 32


@dataclass(frozen=True)
class Rule:
    """Applies to ``host`` and its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def host_of(url: Column) -> Column:
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(found, ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path), reverse=True)[::-1]:
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def next_characters(urls: DataFrame) -> DataFrame:
    """A row for each character of ``url`` and its end: ``chars`` is the character
    behind the ``ORDER`` ones before it.  Other columns stay."""
    edge = F.lit("\n")
    split = urls.withColumn("_all", F.split(F.concat(F.lit("\n" * ORDER), "url", edge), "")).drop("url")
    steps = [F.slice("_all", at + 1, F.size("_all") - ORDER) for at in range(ORDER + 1)]
    each = split.withColumn("_step", F.explode(F.arrays_zip(*steps))).drop("_all")
    return each.withColumn("chars", F.concat(*[F.col("_step")[str(at)] for at in range(ORDER + 1)])).drop("_step")


def character_weights(counts: DataFrame) -> DataFrame:
    """How much likelier rejected URLs make each of ``chars`` than accepted ones, as
    the logarithm in units of 1 / ``UNIT``: whole numbers add up alike in any order."""
    chances = None
    for size in range(ORDER + 1):
        level = counts.groupBy(F.substring("chars", ORDER + 1 - size, size + 1).alias("chars")).agg(
            F.sum("allow").alias("allow"), F.sum("block").alias("block")
        )
        context = Window.partitionBy(F.substring("chars", 1, size))
        level = level.withColumns({f"{v}_context": F.sum(v).over(context) for v in VERDICTS})
        if chances is None:
            level = level.withColumns({f"{v}_shorter": F.lit(1 / 256) for v in VERDICTS})
        else:
            shorter = chances.select(F.col("chars").alias("_end"), *[F.col(f"{v}_chance").alias(f"{v}_shorter") for v in VERDICTS])
            level = level.join(shorter, F.substring("chars", 2, size) == F.col("_end"))
        mixed = {
            v: (F.col(v) + 2 * F.col(f"{v}_shorter")) / (F.col(f"{v}_context") + 2) for v in VERDICTS
        }
        chances = level.select(
            "chars", *[F.when(F.col(f"{v}_context") > 0, mixed[v]).otherwise(F.col(f"{v}_shorter")).alias(f"{v}_chance") for v in VERDICTS]
        )
    ratio = F.log("block_chance") - F.log("allow_chance")
    return chances.select("chars", F.round(ratio * UNIT).cast("long").alias("weight"))


def score_urls(urls: DataFrame, false_blocks: float = 0.01) -> tuple[DataFrame, float]:
    """Learn from every ruled URL of ``urls`` (url, verdict), each counted once, and
    score the others: (_url, score) and the threshold.  It blocks ``false_blocks`` of
    the accepted URLs that were held back, a fifth."""
    lot = F.xxhash64("url")
    held = F.coalesce((F.col("verdict") == "allow") & (F.pmod(lot, F.lit(5)) == 0), F.lit(False))
    urls = materialize(urls.distinct().select("url", "verdict", lot.alias("_url"), held.alias("held")), "urls")
    learnt = {v: F.sum(F.when((F.col("verdict") == v) & ~F.col("held"), 1).otherwise(0)).alias(v) for v in VERDICTS}
    counts = materialize(next_characters(urls).groupBy("chars").agg(*learnt.values()), "url-characters")
    weights = materialize(character_weights(counts), "url-weights")
    judged = next_characters(urls.where("held OR verdict IS NULL").select("url", "_url", "held"))
    scores = judged.join(weights, "chars").groupBy("_url", "held").agg((F.sum("weight") / F.count("*") / UNIT).alias("score"))
    scores = materialize(scores, "url-scores")
    seen = counts.agg(*[F.sum(v).alias(v) for v in VERDICTS]).first()
    limit = scores.where("held").agg(F.percentile_approx("score", 1 - false_blocks).alias("limit")).first()["limit"]
    threshold = max(0.0, limit) if limit is not None and seen["allow"] and seen["block"] else math.inf
    return scores.where("NOT held").select("_url", "score"), threshold


def filter_urls(pages: DataFrame, rules: list[Rule], url_col: str = "url") -> DataFrame:
    """``pages`` with host, path, rule, verdict and, where the model judged, score.
    Columns that already have these names are replaced."""
    made = {"host", "path", "rule", "verdict", "score"} - {url_col}
    ruled = (
        pages.drop(*made)
        .withColumn("host", host_of(F.col(url_col)))
        .withColumn("path", path_of(F.col(url_col)))
        .withColumn("_found", matching_rule(F.col("host"), F.col("path"), rules))
        .withColumn("_url", F.xxhash64(url_col))
    )
    known = ruled.where(F.col("_found").isNotNull() | (F.col("host") != ""))
    scores, threshold = score_urls(known.select(F.col(url_col).alias("url"), F.col("_found.verdict").alias("verdict")))
    judged = ruled.join(scores, "_url", "left").drop("_url")
    by_model = F.when(F.col("score") > F.lit(threshold), "block").otherwise("allow")
    return judged.withColumns(
        {"rule": F.col("_found.rule"), "verdict": F.coalesce("_found.verdict", by_model)}
    ).drop("_found")

"""Exact dedup by block naming.

A text without its white space is cut into blocks of a fixed number of
characters.  The distinct blocks are sorted, and a block's place in that order is
its integer name.  Then adjacent names are paired and the distinct pairs named
the same way, until each document has one name.  Two documents have equal texts
exactly when they end, after equally many levels, with equal names.

Only distinct blocks travel whole, once, and equal ones are merged before the
shuffle; a block's name is then looked up by its SHA-256.  So thousands of copies
of one text cost no more than one, and no task holds a group of copies.

Defined cases: null text is empty, and all empty texts are equal; rows equal in id
and text are one document; a null id is smaller than any other; an empty table
gives no rows; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostalerts.llm.rows import digest, keep_rows, text_mark
from hostalerts.session import materialize

KEY = ["_id", "_mark"]


def _named(distinct: DataFrame, columns: list[str]) -> DataFrame:
    """Number distinct rows in sorted order within their shuffle partition."""
    return distinct.sortWithinPartitions(*columns).withColumn("name", F.monotonically_increasing_id())


def exact_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = 4096
) -> DataFrame:
    """One row per document: id, text mark, keep_id, group_size, kept, text_sha256.

    Of equal texts the one with the most characters (white space included), then
    the smallest id stays.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    bare = docs.select(
        F.col(id_col).alias("_id"),
        text_mark(F.col(text_col)).alias("_mark"),
        F.length(text).alias("n_chars"),
        F.regexp_replace(text, r"[\x20\x09-\x0D]+", "").alias("bare"),
    )
    blocks = F.regexp_extract_all("bare", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    distinct = bare.select(F.explode(blocks).alias("block")).distinct()
    names = materialize(
        _named(distinct, ["block"]).select(digest(F.col("block")).alias("block_sha"), "name"), "block-names"
    )
    seen = materialize(
        bare.select(
            *KEY, "n_chars", digest(F.col("bare")).alias("text_sha256"),
            F.transform(blocks, digest).alias("shas"),
        ).dropDuplicates(KEY),
        "block-digests",
    )
    level = (
        seen.select(*KEY, F.size("shas").alias("width"), F.posexplode("shas").alias("pos", "block_sha"))
        .join(names, "block_sha")
        .select(*KEY, "width", "pos", "name")
    )
    level = materialize(level, "names")
    done, depth = level.where("width = 1").select(*KEY, F.lit(0).alias("depth"), "name"), 0
    widest = level.agg(F.max("width")).first()[0] or 0
    while widest > 1:
        depth += 1
        pairs = materialize(
            level.where("width > 1")
            .groupBy(*KEY, F.expr("CAST((width + 1) DIV 2 AS INT)").alias("width"), F.expr("CAST(pos DIV 2 AS INT)").alias("pos"))
            .agg(
                F.max(F.expr("IF(pos % 2 = 0, name, NULL)")).alias("left"),
                F.coalesce(F.max(F.expr("IF(pos % 2 = 1, name, NULL)")), F.lit(-1)).alias("right"),
            ),
            "name-pairs",
        )
        pair_names = materialize(_named(pairs.select("left", "right").distinct(), ["left", "right"]), "pair-names")
        level = materialize(pairs.join(pair_names, ["left", "right"]).select(*KEY, "width", "pos", "name"), "names")
        done = done.unionByName(level.where("width = 1").select(*KEY, F.lit(depth).alias("depth"), "name"))
        widest = (widest + 1) // 2

    same = [seen[c].eqNullSafe(done[c]) for c in KEY]
    named = seen.join(done, same[0] & same[1], "left").select(
        *[seen[c] for c in KEY], "n_chars", "text_sha256",
        F.coalesce("depth", F.lit(-1)).alias("depth"), F.coalesce("name", F.lit(-1)).alias("name"),
    )
    best = F.min(F.struct((-F.col("n_chars")).alias("n"), F.col("_id"), F.col("_mark")))
    groups = named.groupBy("depth", "name").agg(best.alias("best"), F.count("*").alias("group_size"))
    return named.join(groups, ["depth", "name"]).select(
        *KEY,
        F.col("best._id").alias("keep_id"),
        "group_size",
        (F.col("best._id").eqNullSafe(F.col("_id")) & (F.col("best._mark") == F.col("_mark"))).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    kept = exact_groups(docs, id_col, text_col).where("kept").select(*KEY)
    return keep_rows(docs, kept, id_col, text_col)

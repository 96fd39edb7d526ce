"""Mix sources to target weights by entropy balancing.

Each source is to give a number of words.  Its documents get rates, the expected numbers
of copies, that stay as close to one copy each (in relative entropy) as these constraints
allow.  So that long documents are not traded for short ones, the documents of a source
between two powers of two in length share the constraint: each such band gives its part.

The convex dual has one multiplier for each band.  A document x times as long as the
shortest of its band has the rate ``most / (1 + exp(-multiplier x))``, an exponential tilt
of 0 to ``most`` copies.  Newton steps find all multipliers at once: each is an aggregate
over the distinct lengths of a source, and the first guess is exact for equal lengths, so
a few steps do.

Rates become copies by a fixed random order, in which documents take their next copy until
their source has its words.  Order keys are counted in bins first; only the bin in which a
source reaches its words is put in order.  Last, one document of each source after another
takes or gives back a copy where that brings the source closer to its target.

Defined cases: null texts have no words and are taken 0 times; null sources are one source
that comes last; sources without words have the target 0; repeated rows are documents of
their own; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostalerts.operators.lookup import MAX_BROADCAST_ROWS, size_checked
from hostalerts.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
BINS = 1024
#: Newton steps end when every band is this close to its words, or after so many.
CLOSE, MOST_STEPS = 1e-6, 20
#: A source is close to its target within this share of it.  Until then, up to so many
#: of its documents change their copies.
NEAR, LAST_MOVES = 0.001, 20


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, most: int) -> DataFrame:
    """Add ``target``: ``share`` of all words, dealt to the sources by weights that repeat
    in source order.  A target stops at ``most`` times its source's words, and the excess
    is dealt again.

    All sources below their limit get the same amount for each unit of weight.  In the
    order in which they reach their limits as that amount rises, those come first that
    reach it before the words run out.  There is one row for each source here."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))).alias("place")
    weight = F.array(*map(F.lit, weights))[(F.col("place") - 1) % len(weights)].cast("double")
    dealt = sources.select("*", place).withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    everyone, rising = Window.partitionBy(), Window.orderBy(F.col("limit") / F.col("weight"), "place")
    full_before = F.coalesce(F.sum("limit").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_from = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    words = F.sum("source_size").over(everyone) * share
    dealt = dealt.withColumn("words", words).withColumn("full", full_before + F.col("limit") / F.col("weight") * weight_from <= words)
    taken = F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everyone)
    unit = (F.col("words") - taken) / F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everyone)
    return dealt.withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(F.least("limit", unit * F.col("weight"))))


def tilt_bands(lengths: DataFrame, most: int) -> DataFrame:
    """The multiplier of each band: ``place, band, tilt``.

    ``lengths`` has ``place, band, size, n`` and ``rate``, the copies of each word that
    the source is to give."""
    bands = lengths.groupBy("place", "band").agg(F.first("rate").alias("rate"), F.sum(F.col("size") * F.col("n")).alias("words"))
    first = -F.log(F.lit(float(most)) / F.col("rate") - 1) / 1.5
    tilts = materialize(bands.select("place", "band", (F.col("rate") * F.col("words")).alias("wanted"), first.alias("tilt")), "tilts")
    for _ in range(MOST_STEPS):
        rated = lengths.drop("rate").join(tilts, ["place", "band"]).withColumn("rate", rate_of(most)).withColumn("words", F.col("size") * F.col("n"))
        slope = F.col("words") * length_in_band() * F.col("rate") * (1 - F.col("rate") / most)
        sums = rated.groupBy("place", "band", "wanted", "tilt").agg(F.sum(F.col("words") * F.col("rate")).alias("given"), F.sum(slope).alias("slope"))
        gap = F.col("wanted") - F.col("given")
        sums = materialize(sums.select("place", "band", "wanted", (F.col("tilt") + gap / F.col("slope")).alias("tilt"), (F.abs(gap) / F.col("wanted")).alias("off")), "tilts")
        tilts = sums.drop("off")
        if (sums.agg(F.max("off")).first()[0] or 0) < CLOSE:
            break
    return tilts.select("place", "band", "tilt")


def length_in_band():
    """A document's length as a multiple, from 1 to 2, of the shortest of its band."""
    return F.col("size") / F.pow(F.lit(2.0), F.col("band") - 1)


def rate_of(most: int):
    return most / (1 + F.exp(-F.col("tilt") * length_in_band()))


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: int = 2,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """Per document: _id, size in words, source_size, target (of its source), copies and
    taken, the words of all copies."""
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    sized = materialize(docs.select(F.col(id_col).alias("_id"), F.col(source_col).alias("source"), size.alias("size")), "sizes")
    sources = materialize(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most), "targets")
    known = size_checked(sources.select(F.col("source").alias("_source"), "place", "source_size", "target"), MAX_BROADCAST_ROWS)
    placed = sized.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("source", "_source")
    # As many binary digits as the size has.
    placed = placed.withColumn("band", F.length(F.bin("size"))).withColumn("rate", F.try_divide("target", F.col("source_size").cast("double")))

    whole = F.col("rate") > most * (1 - 1e-9)
    lengths = placed.where((F.col("size") > 0) & ~whole).groupBy("place", "band", "size").agg(F.count("*").alias("n"), F.first("rate").alias("rate"))
    tilts = size_checked(tilt_bands(materialize(lengths, "lengths"), most), MAX_BROADCAST_ROWS)
    # Without a tilt a document has no words, or its source gives all it can.
    rate = F.when(F.col("tilt").isNotNull(), rate_of(most)).when((F.col("size") > 0) & whole, F.lit(float(most))).otherwise(F.lit(0.0))
    rated = placed.join(tilts, ["place", "band"], "left").withColumn("rate", rate).drop("tilt", "band")
    return as_copies(rated, most).withColumn("taken", F.col("copies") * F.col("size"))


def as_copies(rated: DataFrame, most: int) -> DataFrame:
    """``rated`` with whole ``copies`` for its ``rate``, so that each place (source) gives
    close to its ``target`` words."""
    even = (F.shiftrightunsigned(F.xxhash64("_id", "size"), 11) + 0.5) / float(1 << 53)
    part = F.col("rate") - F.floor("rate")
    key = F.when(part > 0, even / part)
    drawn = rated.withColumn("copies", F.floor("rate")).withColumn("key", key).withColumn("bin", F.floor(BINS * F.col("key") / (1 + F.col("key"))))
    drawn = materialize(drawn.drop("rate").withColumn("row", F.monotonically_increasing_id()), "drawn")

    given = drawn.groupBy("place").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("missing"))
    bins = drawn.where("bin IS NOT NULL").groupBy("place", "bin").agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("place").orderBy("bin"))
    edge = bins.withColumn("upto", upto).join(given, "place").where("upto >= missing").groupBy("place").agg(
        F.min("bin").alias("edge"), F.min_by(F.col("missing") - F.col("upto") + F.col("words"), "bin").alias("left")
    )
    edged = drawn.join(size_checked(edge, MAX_BROADCAST_ROWS), "place", "left")
    before = Window.partitionBy("place").orderBy("key", "_id", "row").rowsBetween(Window.unboundedPreceding, -1)
    at_edge = edged.where("bin = edge").withColumn("more", F.coalesce(F.sum("size").over(before), F.lit(0)) + F.col("size") / 2 <= F.col("left"))
    others = edged.where("NOT (bin <=> edge) OR bin IS NULL").withColumn("more", F.coalesce(F.col("bin") < F.coalesce("edge", F.lit(BINS)), F.lit(False)))
    copies = F.col("copies") + F.col("more").cast("long")
    columns = ["row", "_id", "size", "source_size", "target", "place"]
    drawn = materialize(at_edge.unionByName(others).select(*columns, copies.alias("copies")), "copies")


    def moved(change: int):
        """How far off the target the source is when this document changes its copies."""
        return F.struct(F.abs(F.col("gap") - change * F.col("size")).alias("off"), "_id", "row", F.lit(change).alias("change"))

    more, less = F.when(F.col("copies") < most, moved(1)), F.when(F.col("copies") > 0, moved(-1))
    for _ in range(LAST_MOVES):
        gaps = drawn.groupBy("place").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"), F.first("target").alias("goal"))
        gaps = gaps.where(F.abs("gap") > NEAR * F.col("goal")).drop("goal")
        near = drawn.join(size_checked(gaps, MAX_BROADCAST_ROWS), "place")
        best = near.groupBy("place", "gap").agg(F.min(F.least(more, less)).alias("best")).where("best.off < abs(gap)")
        best = materialize(best.select(F.col("best.row").alias("row"), F.col("best.change").alias("change")), "moves")
        if best.isEmpty():
            break
        drawn = drawn.join(size_checked(best, MAX_BROADCAST_ROWS), "row", "left")
        drawn = drawn.withColumn("copies", F.col("copies") + F.coalesce("change", F.lit(0))).drop("change")
    return drawn.select("_id", "size", "source_size", "target", "copies")

"""Mixes sources to target weights by entropy balancing.

Every document gets a rate, the copies of it that the mix should hold. Of all rates that
give each source its target of words, those are chosen that depart least, in relative
entropy, from one copy each. They have the form of a tilt: the odds of each of a
document's possible copies grow exponentially with its size, by one factor per source.
The factors solve the convex dual problem and are found by Newton's method, for all
sources at once, over counts of equally long documents. Rates are then rounded into copies.

All steps are column expressions, joins, windows and sums.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.store import stored
from tallyframe.session import durable

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
#: Parts that equally long documents of a source are dealt into before they are ranked.
CELLS = 64
#: Newton's method ends when every source's expected words are this close to its target.
TOLERANCE = 1e-7
MAX_ROUNDS = 100


def source_targets(sources: DataFrame, weights: Sequence[float], most: int) -> DataFrame:
    """Adds ``target`` to one row per source (``source_size``), in order of ``source_key``.

    The weights repeat along the sources, which share all words by weight. No target
    exceeds ``most`` times its source's size; what is above goes to the others by weight.
    With every full source's limit taken off, the others stand at one level of words per
    weight, which is the highest that any number of full sources would give.
    """
    place = F.row_number().over(Window.orderBy("source_key")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights) + 1)
    limited = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source_key")
    everyone = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everyone) - full) / open_weight
    return limited.withColumn("level", level).withColumn(
        "target", F.least("limit", F.col("weight") * F.max("level").over(everyone))).drop("weight", "limit", "level")


def _rate(tilt: Column, most: int) -> Column:
    """Expected copies: each of ``most`` possible ones is taken with odds that the tilt multiplies.

    Without a tilt this is one copy.
    """
    return most / (1 + (most - 1) * F.exp(-tilt * F.col("size") / F.col("mean_size")))


def _odds(words: Column, most: int) -> Column:
    """Log odds of a source's words among the most that it can give."""
    all_words = F.col("source_size") * float(most)
    inside = F.greatest(all_words * 1e-12, F.least(words, all_words * (1 - 1e-12)))
    return F.log(inside / (all_words - inside))


def _solve_tilts(groups: DataFrame, sources: DataFrame, most: int) -> DataFrame:
    """Adds ``tilt`` to each source, so that its expected words are its target.

    ``groups`` counts ``n`` documents per source and size. Steps are taken in log odds,
    where words are nearly linear in the tilt, and are halved where they would leave the
    range that earlier rounds have shown to hold the solution.
    """
    unknown = F.lit(None).cast("double")
    state = durable(sources.select("*", F.lit(0.0).alias("tilt"), unknown.alias("low"), unknown.alias("high")))
    for _ in range(MAX_ROUNDS):
        rate = _rate(F.col("tilt"), most)
        words = F.col("n") * F.col("size") * rate
        sums = groups.join(state.select("source_key", "tilt", "mean_size"), "source_key").groupBy("source_key").agg(
            F.sum(words).alias("words"), F.sum(words * (1 - rate / most) * F.col("size") / F.col("mean_size")).alias("slope"))
        state = durable(state.join(sums, "source_key"))
        miss = F.abs(F.col("words") - F.col("target")) / F.col("target")
        worst = state.agg(F.max(miss)).first()[0]
        if worst is None or worst <= TOLERANCE:
            return state.drop("low", "high", "words", "slope")
        few = F.col("words") < F.col("target")
        low, high = F.when(few, F.col("tilt")).otherwise(F.col("low")), F.when(few, F.col("high")).otherwise(F.col("tilt"))
        odds_slope = F.col("slope") * F.col("source_size") * most / (F.col("words") * (F.col("source_size") * most - F.col("words")))
        step = F.try_divide(_odds(F.col("target"), most) - _odds(F.col("words"), most), odds_slope)
        state = state.select(*sources.columns, (F.col("tilt") + step).alias("next"), low.alias("low"), high.alias("high"), "tilt")
        inside = (F.col("next") > F.coalesce("low", F.lit(-math.inf))) & (F.col("next") < F.coalesce("high", F.lit(math.inf)))
        middle = F.coalesce((F.col("low") + F.col("high")) / 2, 2 * F.col("tilt") + F.when(F.col("high").isNull(), 1.0).otherwise(-1.0))
        state = state.withColumn("tilt", F.when(inside, F.col("next")).otherwise(middle)).drop("next")
    raise ValueError(f"the sources' tilts did not settle in {MAX_ROUNDS} rounds")


def _whole_copies(groups: DataFrame, most: int) -> DataFrame:
    """Turns the ``rate`` of each source and size into ``copies`` for its ``n`` documents together.

    Running sums of the expected copies are rounded, so that each size gets its share to
    within one copy. What a source's words then lack or exceed is made up by single
    copies of the longest documents that still fit.
    """
    by_size = Window.partitionBy("source_key").orderBy("size")
    upto = F.floor(F.sum(F.col("n") * F.col("rate")).over(by_size) + 0.5)
    rounded = groups.withColumn("upto", upto)
    copies = F.col("upto") - F.coalesce(F.lag("upto").over(by_size), F.lit(0))
    rounded = durable(rounded.withColumn("copies", F.least(copies, most * F.col("n"))).drop("upto"))
    gaps = rounded.groupBy("source_key").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
    room = F.when(F.col("gap") > 0, most * F.col("n") - F.col("copies")).otherwise(F.col("copies"))
    movable = rounded.join(gaps, "source_key").withColumn("room", room).filter("room > 0 and size <= abs(gap)")

    def fill(done: Column, size: Column) -> Column:
        moved = F.least(size["room"], F.floor(done["left"] / size["size"]))
        return F.when(moved > 0, F.struct(
            (done["left"] - moved * size["size"]).alias("left"),
            F.concat(done["moves"], F.array(F.struct(size["size"].alias("size"), moved.alias("moved")))).alias("moves"),
        )).otherwise(done)

    longest_first = F.reverse(F.array_sort(F.collect_list(F.struct("size", "room"))))
    start = F.struct(F.abs("gap").alias("left"), F.array().cast("array<struct<size:bigint,moved:bigint>>").alias("moves"))
    moves = movable.groupBy("source_key", "gap").agg(longest_first.alias("sizes")).select(
        "source_key", F.signum("gap").cast("long").alias("sign"), F.explode(F.aggregate("sizes", start, fill)["moves"]).alias("m")
    ).select("source_key", "m.size", (F.col("sign") * F.col("m.moved")).alias("moved"))
    return rounded.join(moves, ["source_key", "size"], "left").withColumn(
        "copies", F.col("copies") + F.coalesce("moved", F.lit(0))).drop("moved")


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES, id_col: str = "doc_id",
                  text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often each document goes into a mix of all sources by weight.

    A document's ``size`` is its number of words, runs without ASCII white space. Sources
    in order of code point, null last, take the ``weights`` in turn and share as many
    words as there are. A source gives at most ``most`` times its words and a document at
    most ``most`` copies. Per document: ``doc_id``, ``size``, ``source_size``, ``target``
    (its source's words in the mix), ``taken`` (its own) and ``copies``.

    Null and empty texts have no words and no copies. Every row counts by itself, also if
    its id repeats. The same rows give the same mix. An empty table gives an empty result.
    """
    source = F.col(source_col).cast("string")
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = stored(docs.select(
        F.col(id_col).alias("doc_id"), F.when(source.isNull(), "1").otherwise(F.concat(F.lit("0"), source)).alias("source_key"),
        size.alias("size"), F.xxhash64(F.lit(17), F.col(id_col)).alias("draw")), "document-sizes")
    cell = F.pmod("draw", F.lit(CELLS)).alias("cell")
    cells = durable(sized.groupBy("source_key", "size", cell).agg(F.count("*").alias("cell_n")))
    groups = durable(cells.groupBy("source_key", "size").agg(F.sum("cell_n").alias("n")))
    totals = groups.groupBy("source_key").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"),
                                              F.sum(F.when(F.col("size") > 0, F.col("n"))).alias("filled"))
    sources = durable(source_targets(totals, weights, most))

    worded = sources.filter("source_size > 0").withColumn("mean_size", F.col("source_size") / F.col("filled")).drop("filled")
    is_full = F.col("target") >= F.col("source_size") * most * (1 - TOLERANCE)
    tilts = _solve_tilts(groups.filter("size > 0"), worded.filter(~is_full), most).withColumn("full", F.lit(False))
    tilts = tilts.unionByName(worded.filter(is_full).select("*", F.lit(0.0).alias("tilt"), F.lit(True).alias("full")))
    rate = F.when(F.col("full"), float(most)).otherwise(_rate(F.col("tilt"), most))
    rated = groups.filter("size > 0").join(tilts, "source_key").select("source_key", "size", "n", "target", rate.alias("rate"))
    copies = _whole_copies(rated, most).select("source_key", "size", "n", "copies")

    # Documents of equal source and size get equally many copies, and the first of them one more.
    before = F.sum("cell_n").over(Window.partitionBy("source_key", "size").orderBy("cell")) - F.col("cell_n")
    even = F.floor(F.col("copies") / F.col("n"))
    planned = cells.withColumn("before", before).join(copies, ["source_key", "size"], "left").select(
        "source_key", "size", "cell", F.coalesce(even, F.lit(0)).alias("even"),
        F.coalesce(F.col("copies") - even * F.col("n") - F.col("before"), F.lit(0)).alias("extra"))
    planned = planned.join(sources.select("source_key", "source_size", "target"), "source_key")
    place = F.row_number().over(Window.partitionBy("source_key", "size", "cell").orderBy("draw", "doc_id"))
    ranked = sized.withColumn("cell", cell).withColumn("place", place)
    own = (F.col("even") + (F.col("place") <= F.col("extra")).cast("long")).alias("copies")
    return ranked.join(planned, ["source_key", "size", "cell"]).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * own).alias("taken"), own)

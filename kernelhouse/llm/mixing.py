"""Mixing of document sources to target word counts by entropy balancing.

Each source gets a target from its weight.  Document rates are the ones that meet the targets while staying closest, in
entropy per document, to the preference each document came with: ``preference * exp(multiplier * size)``, at most
``LIMIT``, with one multiplier per source.  The multipliers solve the convex dual by Newton steps over distributed sums.
Rates are then rounded to whole copies, with the fractions spent so that each source meets its target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kernelhouse.llm.common import WORD, materialize
from kernelhouse.operators.joins import NODE_DIMENSION_ROWS, bounded_broadcast

WEIGHTS = (5, 2, 1)
LIMIT = 3             # most copies of a document, and of a source's words
STEPS = 60            # Newton steps at most; ten or so reach the precision
PRECISION = 1e-9      # share of a target that the rates may miss before they are rounded
PASSES = 5            # rounds that close the gap left by rounding
PREFERENCE_GRID = 100  # preferences are rounded to this fraction, which bounds the groups per source


def _sized(docs: DataFrame, preference: str | None, *carried) -> DataFrame:
    """Each document's words and preference, beside ``carried`` columns; a null text has no words."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    liking = F.lit(1.0) if preference is None else F.least(F.lit(1.0), F.greatest(
        F.lit(1 / PREFERENCE_GRID), F.round(F.coalesce(F.col(preference), F.lit(1.0)) * PREFERENCE_GRID) / PREFERENCE_GRID))
    return docs.select("doc_id", "source", words.alias("size"), liking.cast("double").alias("liking"), *carried)


def _targets(sources: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Share all words among the sources by weight; a target stops at ``LIMIT`` times its source's words.

    ``sources`` has one row per source, so these windows are as small as the list of sources.  Ordered by how early
    they reach their limit, the sources at their limit come first; the rest share what is left by weight.
    """
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    ranked = sources.select("*", number.alias("source_no")).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") - 1) % len(weights) + 1))
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "source_no")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything)
    level = (total - LIMIT * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / F.sum("weight").over(after)
    leveled = ranked.withColumn("level", level)
    free = F.when(LIMIT * F.col("source_size") > F.col("level") * F.col("weight"), F.col("level"))
    return (leveled.withColumn("level", F.max(free).over(everything))
            .withColumn("target", F.least(LIMIT * F.col("source_size").cast("double"),
                                          F.coalesce(F.col("level") * F.col("weight"), F.lit(float("inf")))))
            .drop("level", "weight"))


def _rate():
    """Copies of a document at its source's ``multiplier``, before rounding."""
    tilted = F.col("liking") * F.exp(F.col("multiplier") * F.col("size"))
    return F.least(F.lit(float(LIMIT)), F.when(F.col("size") == 0, F.col("liking")).otherwise(tilted))


def _multipliers(sized: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Per source: its words, target and the ``multiplier`` at which its documents' rates add up to the target.

    Each step adds up, over the documents of all sources, the words taken at the present multipliers and how fast they
    grow, and moves every source's multiplier by Newton's rule.  A step that would leave the bracket known to hold the
    solution goes to its middle instead.  Documents equal in source, size and preference are added up once.
    """
    alike = materialize(sized.where("size > 0").groupBy("source", "size", "liking").agg(F.count("*").alias("docs")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # A source that has to give all it may has no finite multiplier.
    full = F.col("target") >= LIMIT * F.col("source_size") * (1 - 1e-12)
    state = materialize(_targets(sources, weights).withColumns({
        "multiplier": F.when(full & (F.col("source_size") > 0), float("inf")).otherwise(0.0),
        "low": F.lit(float("-inf")), "high": F.lit(float("inf"))}))
    numbers = state.select(F.col("source").alias("of"), "source_no")
    alike = materialize(alike.join(bounded_broadcast(numbers), F.col("source").eqNullSafe(F.col("of"))).select("source_no", "size", "liking", "docs"))
    words = F.col("docs") * F.col("size")
    for _ in range(STEPS):
        open_sources = state.where(~full)
        sums = (alike.join(bounded_broadcast(open_sources.select("source_no", "multiplier")), "source_no").withColumn("rate", _rate())
                .groupBy("source_no").agg(F.sum(words * F.col("rate")).alias("taken"),
                                          F.sum(F.when(F.col("rate") < LIMIT, words * F.col("size") * F.col("rate"))).alias("slope")))
        moved = state.join(sums, "source_no", "left")
        over, here = F.col("taken") > F.col("target"), F.col("multiplier")
        moved = moved.withColumns({"low": F.when(over, F.col("low")).otherwise(here), "high": F.when(over, here).otherwise(F.col("high"))})
        newton = here + (F.col("target") - F.col("taken")) / F.nullif("slope", F.lit(0.0))
        inside = (newton >= F.col("low")) & (newton <= F.col("high"))
        step = F.when(F.col("taken").isNull(), here).when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2)
        off = F.abs(F.col("taken") - F.col("target")) / F.col("target")
        done = F.coalesce(off < PRECISION, F.lit(True))
        state = materialize(moved.select("source", "source_size", "source_no", "target", F.when(done, here).otherwise(step).alias("multiplier"),
                                         "low", "high", done.alias("done")))
        if state.where("NOT done").isEmpty():
            break
    return state.drop("low", "high", "done")


def _alike():
    """A number that rows share when the mix can't tell them apart."""
    return F.xxhash64("doc_id", "size", "liking", "source").alias("alike")


def _repeats(sized: DataFrame) -> DataFrame:
    """How many ``times`` rows come that come more than once."""
    return sized.groupBy(_alike()).agg(F.count("*").alias("times")).where("times > 1")


def _rates(sized: DataFrame, sources: DataFrame, repeats: DataFrame) -> DataFrame:
    """Attach each document's source figures, its whole copies and its place in the order for one copy more.

    Rows that are alike share a place and are taken together; ``bulk`` is the words of them all.
    """
    unit = F.shiftrightunsigned(F.xxhash64("doc_id", "size"), 11) / F.lit(float(1 << 53))
    # Documents come in the order of a uniform draw over their fraction, mapped to 24 bits.
    place = F.when((F.col("part") > 1e-9) & (F.col("size") > 0),
                   F.floor(unit / (unit + F.col("part")) * (1 << 24)).cast("long"))
    joined = sized.join(bounded_broadcast(sources.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of")))
    joined = (joined.withColumn("alike", _alike()).join(bounded_broadcast(repeats, NODE_DIMENSION_ROWS), "alike", "left")
              .withColumn("bulk", F.col("size") * F.coalesce("times", F.lit(1))).drop("alike", "times"))
    return (joined.drop("of").withColumn("rate", _rate()).withColumn("whole", F.floor(F.col("rate") + 1e-9))
            .withColumn("part", F.col("rate") - F.col("whole")).withColumn("place", place))


def _reach(docs: DataFrame, gaps: DataFrame, unit: str) -> DataFrame:
    """Per source, the first ``unit`` of places at which the words taken in order would exceed the gap."""
    order = Window.partitionBy("source_no").orderBy("unit")
    filled = (docs.groupBy("source_no", F.expr(unit).alias("unit")).agg(F.sum("size").alias("words"))
              .withColumn("upto", F.sum("words").over(order)))
    return (gaps.join(filled, "source_no", "left").groupBy("source_no", "gap")
            .agg(F.min(F.when(F.col("upto") > F.col("gap"), F.col("unit"))).alias("edge"),
                 F.coalesce(F.max(F.when(F.col("upto") <= F.col("gap"), F.col("upto"))), F.lit(0)).alias("taken")))


def _spend_fractions(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Per source, an array of (gap, cut): in each pass, documents no larger than the gap, repeats included, and placed
    below the cut get one copy more.  Every pass looks for smaller documents to fill what the last one left."""
    gaps = materialize(docs.groupBy("source_no").agg((F.first("target") - F.sum(F.col("whole") * F.col("size"))).alias("gap"))
                       .withColumn("cuts", F.expr("CAST(array() AS array<struct<gap: double, cut: bigint>>)")))
    for _ in range(PASSES):
        near = docs.join(bounded_broadcast(gaps), "source_no").where(f"bulk <= gap AND place IS NOT NULL AND NOT {_TAKEN}")
        near = near.select("source_no", "size", "place")
        # Two rounds over 4,096 counters each narrow the place down without ordering the documents.
        rough = materialize(_reach(near, gaps.select("source_no", "gap"), "shiftright(place, 12)"))
        edge = near.join(bounded_broadcast(rough.select("source_no", "edge")), "source_no").where("shiftright(place, 12) = edge")
        exact = _reach(edge, rough.select("source_no", (F.col("gap") - F.col("taken")).alias("gap")), "place")
        exact = exact.select("source_no", F.coalesce("edge", F.lit(1 << 24)).alias("cut"), F.col("taken").alias("more"))
        gaps = materialize(
            gaps.join(rough.select("source_no", "taken"), "source_no").join(exact, "source_no")
            .select("source_no", (F.col("gap") - F.col("taken") - F.col("more")).alias("gap"),
                    F.concat("cuts", F.array(F.struct("gap", "cut"))).alias("cuts")))
    return gaps.select("source_no", "cuts")


_TAKEN = "exists(cuts, c -> bulk <= c.gap AND place < c.cut)"


def _plan(sized: DataFrame, weights: tuple[int, ...]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The tables of sources and of repeated rows that settle how often each document is taken."""
    sources, repeats = _multipliers(sized, weights), materialize(_repeats(sized))
    return sources, repeats, _spend_fractions(_rates(sized, sources, repeats), sources)


def _copies(sized: DataFrame, sources: DataFrame, repeats: DataFrame, cuts: DataFrame) -> DataFrame:
    """``sized`` with its source's figures and ``copies``; needs no shuffle while sources and repeated rows are few."""
    extra = F.coalesce(F.expr(_TAKEN), F.lit(False)).cast("int")
    return (_rates(sized, sources, repeats).join(bounded_broadcast(cuts), "source_no")
            .withColumn("copies", (F.col("whole") + extra).cast("int")))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, preference: str | None = None) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, size, source_size, target, copies``.

    Sources in code-point order, null last, weigh ``weights``, repeating, and share as many words as there are; no
    target exceeds ``LIMIT`` times its source's words, and what it can't take goes to the others by weight.
    ``preference`` names a column between 0 and 1 that favours documents within their source (null: 1).  Sizes are
    words, 0 for a null text; a document without words keeps its whole copies.  Copies depend on ids and sizes
    alone, so reruns agree; rows repeated in ``docs`` count and are taken alike.
    """
    sized = materialize(_sized(docs, preference))
    return _copies(sized, *_plan(sized, weights)).select("doc_id", "source", "size", "source_size", "target", "copies")


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``docs`` with every row as often as the mix takes it, and its columns unchanged."""
    plan = _plan(materialize(_sized(docs, None)), weights)
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document")
    return (_copies(_sized(docs, None, whole), *plan)
            .select(F.explode(F.array_repeat("document", F.col("copies"))).alias("document")).select("document.*"))

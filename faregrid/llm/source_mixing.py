"""Mix document sources to target weights by entropy balancing.

Each source has a target number of words.  Among all document rates between 0
and ``MAX_COPIES`` that meet the targets, entropy balancing takes those closest
to one copy each.  They are exponentially tilted by document size,

    rate = MAX_COPIES / (1 + exp(-tilt * size)),

with one tilt per source, the solution of a convex problem (its dual).  The
rate depends on a document only through source and size, so Newton's method
runs on counts of documents by source and size.  The rates are then rounded to
whole copies so that every source stays near its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregrid.llm.frames import MAX_BROADCAST_IDS, stored

#: A document is taken at most so many times.
MAX_COPIES = 2
#: Relative error of the expected words at which the iterations end; rounding corrects the rest.
TOLERANCE = 1e-4
_STEPS_PER_JOB = 4
_MAX_JOBS = 8
_CORRECTIONS = 3
_BUCKETS = 1024


def word_count(text: Column | str) -> Column:
    """Number of words (runs of anything but ASCII white space); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5) -> DataFrame:
    """``source_id, source, source_size, target`` for documents with ``source, size``.

    Sources in code point order, null last, take ``weights`` in turn and share
    ``share`` times all words.  No target exceeds ``MAX_COPIES`` times its
    source; what is above is shared out again by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = totals.withColumn("source_id", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("source_id") - 1, F.lit(len(weights))) + 1).cast("int"))
    table = ordered.withColumn("weight", weight).withColumn("most", F.lit(float(MAX_COPIES)) * F.col("source_size"))
    # Sources fill up in the order of most / weight.  Those before a source are full if it is.
    order = Window.orderBy(F.col("most") / F.col("weight"), "source_id")
    every, before = Window.partitionBy(), order.rowsBetween(Window.unboundedPreceding, -1)
    left = lambda column, total: total - F.coalesce(F.sum(column).over(before), F.lit(0.0))
    table = table.withColumn("words_left", left("most", share * F.sum("source_size").over(every)))
    table = table.withColumn("weight_left", left("weight", F.sum("weight").over(every)))
    table = table.withColumn("level", F.col("words_left") / F.col("weight_left"))
    table = table.withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
    table = table.withColumn("place", F.row_number().over(order))
    table = table.withColumn("level", F.min_by(F.when(~F.col("full"), F.col("level")), F.when(~F.col("full"), F.col("place"))).over(every))
    target = F.when(F.col("full"), F.col("most")).otherwise(F.col("level") * F.col("weight"))
    return table.select("source_id", "source", "source_size", target.alias("target"))


def _rate(tilt: Column, z: Column) -> Column:
    return F.lit(float(MAX_COPIES)) / (1 + F.exp(-F.greatest(F.least(tilt * z, F.lit(500.0)), F.lit(-500.0))))


def _newton_step(state: DataFrame, classes: DataFrame) -> DataFrame:
    """One step for every source, kept within the interval that is known to hold the solution."""
    rate = _rate(F.col("tilt"), F.col("z"))
    slope = rate * (1 - rate / MAX_COPIES) * F.col("z")
    words = F.col("n") * F.col("size")
    sums = classes.join(state, "source_id").groupBy(*state.columns).agg(
        F.sum(words * rate).alias("got"), F.sum(words * slope).alias("slope")
    )
    over = F.col("got") > F.col("target")
    sums = sums.withColumn("low", F.when(over, F.col("low")).otherwise(F.col("tilt")))
    sums = sums.withColumn("high", F.when(over, F.col("tilt")).otherwise(F.col("high")))
    newton = F.col("tilt") + F.try_divide(F.col("target") - F.col("got"), "slope")
    inside = (newton > F.col("low")) & (newton < F.col("high"))
    tilt = F.when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2)
    error = F.abs(F.col("got") - F.col("target")) / F.greatest("target", F.lit(1.0))
    return sums.withColumn("tilt", F.when(error < TOLERANCE / 10, F.col("tilt")).otherwise(tilt)).withColumn("error", error).select(*state.columns)


def tilts(classes: DataFrame, targets: DataFrame) -> DataFrame:
    """``source_id, tilt``: the solution of the dual for each source.

    ``classes`` has ``source_id, size, z, n`` (z: size over a typical size).
    """
    state = targets.select(
        "source_id", F.col("target").cast("double").alias("target"),
        F.lit(0.0).alias("tilt"), F.lit(-1e6).alias("low"), F.lit(1e6).alias("high"), F.lit(1.0).alias("error"),
    )
    for _ in range(_MAX_JOBS):
        for _ in range(_STEPS_PER_JOB):
            state = _newton_step(state, classes)
        state = stored(state, "tilts")
        if (state.agg(F.max("error")).first()[0] or 0) < TOLERANCE:
            break
    return state.select("source_id", "tilt")


def _whole_copies(classes: DataFrame, targets: DataFrame) -> DataFrame:
    """``copies`` for each class of ``source_id, size, n, rate``: whole numbers near n * rate that meet the target.

    From the largest size down the running total is rounded.  What a source
    then lacks or exceeds is made up by the class that comes closest, a few times.
    """
    order = Window.partitionBy("source_id").orderBy(F.desc("size"))
    total = F.sum(F.col("n") * F.col("rate")).over(order)
    classes = classes.withColumn("upto", F.floor(total + 0.5))
    classes = classes.withColumn("copies", F.col("upto") - F.coalesce(F.lag("upto").over(order), F.lit(0))).drop("upto")
    most = MAX_COPIES * F.col("n")
    for _ in range(_CORRECTIONS):
        lack = classes.groupBy("source_id").agg(F.sum(F.col("copies") * F.col("size")).alias("got"))
        lack = lack.join(targets.select("source_id", "target"), "source_id").select("source_id", (F.col("target") - F.col("got")).alias("lack"))
        open_ = classes.join(lack, "source_id").withColumn(
            "change", F.greatest(-F.col("copies"), F.least(most - F.col("copies"), F.round(F.try_divide("lack", "size")).cast("long")))
        )
        best = open_.filter("change != 0").groupBy("source_id").agg(
            F.min_by(F.struct("size", "change"), F.struct(F.abs(F.col("lack") - F.col("change") * F.col("size")), "size")).alias("best")
        )
        classes = classes.join(best, "source_id", "left").withColumn(
            "copies", F.col("copies") + F.when(F.col("best.size") == F.col("size"), F.col("best.change")).otherwise(0)
        ).drop("best")
        classes = stored(classes, "copies")
    return classes


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5) -> DataFrame:
    """How often each document is taken so that sources have the given weights.

    Returns per row ``doc_id, source, size, source_size, target, copies,
    taken``: words in the text, in its source and in the source's target,
    copies of the document (0 to ``MAX_COPIES``) and words they have.  The
    choice among documents of equal source and size follows a hash of
    ``doc_id``, so a rerun gives the same mix.

    Null texts have no words and are not taken; a null source is a source of
    its own; repeated rows count as separate documents.  Other columns are
    ignored.
    """
    sizes = stored(documents.select("doc_id", "source", word_count("text").alias("size")), "sizes")
    targets = stored(source_targets(sizes, weights, share), "targets")
    numbered = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select("doc_id", sizes["source"], "size", "source_id", "source_size", "target")

    classes = numbered.filter("size > 0").groupBy("source_id", "size").agg(F.count("*").alias("n"))
    typical = classes.groupBy("source_id").agg((F.sum(F.col("n") * F.col("size") * F.col("size").cast("double")) / F.sum(F.col("n") * F.col("size"))).alias("typical"))
    classes = stored(classes.join(typical, "source_id").withColumn("z", F.col("size") / F.col("typical")).drop("typical"), "classes")
    full = F.col("target") >= MAX_COPIES * F.col("source_size")
    solved = targets.join(tilts(classes, targets.filter(~full & (F.col("source_size") > 0))), "source_id", "left")
    rate = F.when(full, F.lit(float(MAX_COPIES))).otherwise(_rate(F.col("tilt"), F.col("z")))
    rated = classes.join(solved.select("source_id", "source_size", "target", "tilt"), "source_id").select("source_id", "size", "n", rate.alias("rate"))
    copies = _whole_copies(rated, targets).select("source_id", "size", "n", F.col("copies").alias("class_copies"))

    # Documents of a class are ranked in buckets, so that a class of any size is spread over tasks.
    keyed = numbered.filter("size > 0").withColumn("key", F.xxhash64("doc_id")).withColumn("bucket", F.pmod("key", F.lit(_BUCKETS)))
    own = ["source_id", "size"]
    before = Window.partitionBy(*own).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = keyed.groupBy(*own, "bucket").count().withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    ranked = keyed.withColumn("rank", F.row_number().over(Window.partitionBy(*own, "bucket").orderBy("key", "doc_id")))
    ranked = ranked.join(buckets, [*own, "bucket"]).join(copies, own)
    extra = (F.col("before") + F.col("rank") <= F.col("class_copies") % F.col("n")).cast("long")
    taken = ranked.withColumn("copies", F.floor(F.col("class_copies") / F.col("n")) + extra)
    none = numbered.filter("size = 0").withColumn("copies", F.lit(0).cast("long"))
    columns = ["doc_id", "source", "size", "source_size", "target", "copies"]
    return taken.select(*columns).union(none.select(*columns)).withColumn("taken", F.col("copies") * F.col("size"))


def mixed_documents(documents: DataFrame, **mix) -> DataFrame:
    """The mix itself: each row of ``documents`` as often as ``mix_sources`` takes it, numbered in ``copy``."""
    taken = mix_sources(documents, **mix).filter("copies > 0").groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies"))
    taken = stored(taken, "taken")
    small = taken.count() <= MAX_BROADCAST_IDS
    joined = documents.join((F.broadcast(taken) if small else taken).toDF("_id", "_copies"), F.col("doc_id").eqNullSafe(F.col("_id")))
    return joined.select(*documents.columns, F.explode(F.sequence(F.lit(1), "_copies")).alias("copy"))

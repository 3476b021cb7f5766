"""Pair each document with the next one in id order, without sorting all of them in one task."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregrid.llm.frames import rows_with_ids, stored

#: Documents in an id range on average, and the most ranges that there are.
RANGE_ROWS = 2_000
MAX_RANGES = 100_000


def id_ranges(documents: DataFrame, count: int) -> Column:
    """The range (from 0) that a ``doc_id`` falls into; ranges hold about ``RANGE_ROWS`` rows however the ids are spread.

    The range bounds are quantiles of the ids.  A row is compared with every
    n-th bound, then with those that follow the last one below it.
    """
    ranges = min(MAX_RANGES, count // RANGE_ROWS + 1)
    shares = [i / ranges for i in range(1, ranges)]
    bounds = sorted({int(b) for b in documents.approxQuantile("doc_id", shares, 1 / (4 * ranges))}) if shares else []
    # Ids near the limits of 64 bits are rounded on the way here.
    bounds = [b for b in bounds if -(2**63) <= b < 2**63]
    if not bounds:
        return F.lit(0).cast("long")
    step = math.isqrt(len(bounds)) + 1
    known = lambda values: F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")
    passed = lambda values: F.size(F.filter(values, lambda b: b <= F.col("doc_id")))
    block = (passed(known(bounds[::step])) - 1) * step
    return F.when(F.col("doc_id") < bounds[0], 0).otherwise(block + passed(F.slice(known(bounds), block + 1, step))).cast("long")


def with_next(documents: DataFrame, columns: list[str], derived: dict[str, Column] | None = None) -> DataFrame:
    """``documents`` with ``next_<column>`` from the document with the next larger ``doc_id`` (after the largest: the smallest).

    Ids are dealt into ranges.  Within a range the next row follows in order;
    only the last one looks up the first row of the next range that has any.
    ``derived`` columns are added to each row and its next one.
    Repeated rows of an id follow each other in the order of ``columns``.
    Rows without ``doc_id`` come before all others.
    """
    derived = derived or {}
    count = documents.count()
    if not count:
        documents = documents.withColumns(derived)
        return documents.select("*", *[F.col(c).alias(f"next_{c}") for c in [*columns, *derived]])
    place = F.when(F.col("doc_id").isNull(), -1).otherwise(id_ranges(documents, count))
    ranged = documents.withColumns(derived).withColumn("id_range", place)

    firsts = documents.select("doc_id").withColumn("id_range", place).groupBy("id_range").agg(F.min("doc_id").alias("first_id"))
    around = Window.orderBy("id_range")
    start = F.first("first_id").over(around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    firsts = firsts.withColumn("doc_id", F.coalesce(F.lead("first_id").over(around), start)).select("id_range", "doc_id")
    firsts = stored(firsts, "id-ranges")
    heads = rows_with_ids(documents.select("doc_id", *columns), firsts.select("doc_id"), firsts.count())
    # Derived here, so only for the few rows that were looked up.
    heads = heads.groupBy("doc_id").agg(F.min(F.struct(*columns)).alias("head")).select("doc_id", "head.*").withColumns(derived)
    every = [*columns, *derived]
    heads = heads.select("doc_id", F.struct(*every).alias("head"))
    heads = firsts.join(heads, "doc_id", "left").select("id_range", "head")

    order = Window.partitionBy("id_range").orderBy("doc_id", *columns)
    rows = ranged.withColumn("following", F.lead(F.struct(*every)).over(order)).join(heads, "id_range", "left")
    following = F.coalesce("following", "head")
    return rows.select(*documents.columns, *derived, *[following[c].alias(f"next_{c}") for c in every])

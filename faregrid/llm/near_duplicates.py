"""Near-duplicate documents by an inverted join on MinHash coordinates.

Each text gets a MinHash signature over its distinct word shingles.  A text is
posted under each of its (coordinate, value) pairs; texts that share enough
postings are candidates, and candidates are confirmed on their full shingle
sets.  Three things keep long posting lists from producing all their pairs:

* texts with equal shingle sets are one node from the start;
* a text that must share ``matches`` coordinates with a partner shares at
  least one of its rarest ones, so the most frequent ``matches - 1`` of its
  lists are skipped, and texts with fewer shared coordinates have no partner;
* members of a list are first compared with a few leaders.  Only members that
  this leaves in different components are then compared with each other, and
  only if they meet in a shingle that leaves room for enough others in common.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregrid.llm.frames import rows_with_ids, stored
from faregrid.llm.linking import linked_groups
from faregrid.llm.shingles import shingle_sets

_COLUMNS_AT_ONCE = 4096
#: Largest to smallest number of shingles of the texts in one size class.
SIZE_CLASS_RATIO = 1.02


def minhash(shingles: np.ndarray, xors: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One 32-bit minimum per coordinate, over all shingles."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(len(xors), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(x), _COLUMNS_AT_ONCE):
        part = (x[None, at : at + _COLUMNS_AT_ONCE] ^ xors[:, None]) * factors[:, None]
        np.minimum(low, part.min(axis=1), out=low)
    return low.view(np.int32)


def signatures(documents: DataFrame, words: int, coordinates: int) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b, signature``: set_a and set_b together identify the shingle set."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rng = np.random.default_rng(20)
        xors = rng.integers(0, 2**32, coordinates, dtype=np.uint32)
        factors = rng.integers(0, 2**31, coordinates, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        for batch in batches:
            rows = [
                (len(s), int(s.sum(dtype=np.uint64).view(np.int64)), int((s * (s | np.uint64(1))).sum(dtype=np.uint64).view(np.int64)), minhash(s, xors, factors))
                for s in shingle_sets(batch["text"], words)
            ]
            out = pd.DataFrame(rows, columns=["n_shingles", "set_a", "set_b", "signature"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return documents.select("doc_id", "text").mapInPandas(
        sign, "doc_id long, n_shingles long, set_a long, set_b long, signature array<int>"
    )


def _postings(nodes: DataFrame, matches: int) -> DataFrame:
    """``list, doc_id``: each text under its rarest shared coordinate values, as many as any partner must meet."""
    every = nodes.select("doc_id", F.posexplode("signature").alias("i", "v")).select("doc_id", F.xxhash64("i", "v").alias("list"))
    shared = every.withColumn("n", F.count("*").over(Window.partitionBy("list"))).filter("n > 1")
    own = Window.partitionBy("doc_id")
    ranked = shared.withColumn("shared", F.count("*").over(own)).withColumn("rank", F.row_number().over(own.orderBy("n", "list")))
    return ranked.filter(F.col("rank") <= F.col("shared") - matches + 1).select("list", "doc_id")


def _colliding(pairs: DataFrame, nodes: DataFrame, matches: int) -> DataFrame:
    """The pairs (a, b) whose signatures agree in at least ``matches`` coordinates."""
    own = nodes.select("doc_id", "signature")
    both = pairs.join(own.toDF("a", "sa"), "a").join(own.toDF("b", "sb"), "b")
    equal = F.aggregate(F.zip_with("sa", "sb", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    return both.filter(equal >= matches).select("a", "b").distinct()


def _confirmed(pairs: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have a Jaccard likeness of at least ``percent`` hundredths."""
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidates")
    texts = rows_with_ids(documents.select("doc_id", "text"), ids, ids.count())

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, codes = np.unique(np.concatenate([batch["ta"].fillna(""), batch["tb"].fillna("")]).astype(object), return_inverse=True)
            sets = list(shingle_sets(texts, words))
            keep = []
            for i, j in zip(codes[: len(batch)], codes[len(batch) :]):
                x, y = sets[i], sets[j]
                if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
                    keep.append(False)
                    continue
                merged = np.sort(np.concatenate((x, y)), kind="stable")
                common = int((merged[1:] == merged[:-1]).sum())
                keep.append(common > 0 and 100 * common >= percent * (len(merged) - common))
            yield batch.loc[keep, ["a", "b"]]

    joined = pairs.join(texts.toDF("a", "ta"), "a").join(texts.toDF("b", "tb"), "b")
    return joined.select("a", "b", "ta", "tb").mapInPandas(confirm, "a long, b long")


def _size_class(size: Column) -> Column:
    return F.floor(F.ln(size) / math.log(SIZE_CLASS_RATIO))


def telling_shingles(documents: DataFrame, placed: DataFrame, words: int, percent: int) -> DataFrame:
    """``list, side, doc_id``: documents under the shingles in which a partner in another component must meet them.

    Shingles have one order: first those that occur in one component only, then
    the rarest.  Partners must have a number of shingles in common that follows
    from their sizes, so the first one in common comes early enough in both to
    leave room for that many.  The later a shingle comes, the smaller is the
    largest partner that it can lead to.  A document is therefore posted once
    per size class of partners, and the sides of a list are the two classes.
    Heavily edited versions of a text find no partner of their own size this
    way, and are not compared with the whole family of that text.
    """

    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, component_id, s in zip(batch["doc_id"], batch["component_id"], shingle_sets(batch["text"], words)):
                yield pd.DataFrame({"doc_id": doc_id, "component_id": component_id, "size": len(s), "list": s.view(np.int64)})

    placed = stored(placed, "placed")
    texts = rows_with_ids(documents.select("doc_id", "text"), placed, placed.count(), how="inner")
    every = texts.select("doc_id", "component_id", "text").mapInPandas(shingles, "doc_id long, component_id long, size long, list long")
    lists = every.groupBy("list").agg(F.count("*").alias("n"), (F.min("component_id") != F.max("component_id")).alias("across"))
    order = Window.partitionBy("doc_id", "size").orderBy("across", "n", "list")
    ranked = every.join(lists, "list").withColumn("rank", F.row_number().over(order)).filter("across")
    # Sizes a and b need percent * (a + b) / (100 + percent) shingles in common; size - rank + 1 are left.
    smallest = F.ceil(F.col("size") * percent / 100)
    largest = F.floor(((F.col("size") - F.col("rank") + 1) * (100 + percent) - F.col("size") * percent) / percent)
    ranked = ranked.withColumns({"smallest": smallest, "largest": largest}).filter("largest >= smallest")
    own, partner = _size_class(F.col("size")), F.col("partner")
    classes = F.explode(F.sequence(_size_class(F.col("smallest")), _size_class(F.col("largest"))))
    posted = ranked.select("doc_id", "list", own.alias("own"), classes.alias("partner"))
    return posted.select(
        F.xxhash64("list", F.least("own", partner), F.greatest("own", partner)).alias("list"),
        F.signum(F.col("own") - partner).cast("int").alias("side"), "doc_id",
    ).distinct()


def near_duplicates(
    documents: DataFrame, words: int = 5, percent: int = 80, coordinates: int = 64, matches: int = 38
) -> DataFrame:
    """Group documents whose word shingle sets have a Jaccard likeness of ``percent`` hundredths or more.

    Returns ``doc_id, n_shingles, component_id`` per row of ``documents``:
    the size of its set of distinct ``words``-word shingles and the smallest
    ``doc_id`` reachable through links.  Words are separated by ASCII white
    space; A-Z are lower-cased.

    A pair at exactly the limit of 80 % is overlooked with a probability of
    4e-5 for the default ``coordinates`` and ``matches``; at 85 %, of 2e-7.

    Odd rows: a null or blank text has no shingles and is linked with
    nothing.  Rows without ``doc_id`` join the component of equal texts, else
    theirs is null.  Repeated ids are compared text by text.  Other columns
    are ignored.
    """
    signed = stored(signatures(documents, words, coordinates), "signatures")
    key = ["n_shingles", "set_a", "set_b"]
    nodes = stored(
        signed.filter("n_shingles > 0 and doc_id is not null")
        .groupBy(*key)
        .agg(F.min_by("signature", "doc_id").alias("signature"), F.min("doc_id").alias("doc_id")),
        "texts",
    )
    groups = linked_groups(
        stored(_postings(nodes, matches), "postings"),
        lambda pairs: _confirmed(stored(_colliding(pairs, nodes, matches), "pairs"), documents, words, percent),
        lambda placed: telling_shingles(documents, placed, words, percent),
    )

    named = nodes.select(*key, F.col("doc_id").alias("node")).join(groups.withColumnRenamed("doc_id", "node"), "node", "left")
    named = named.select(*key, F.coalesce("component_id", "node").alias("component_id"))
    return signed.join(named, key, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(documents: DataFrame, **limits) -> DataFrame:
    """``documents`` with one document of each group of near duplicates, that with the smallest id.

    Of repeated rows with equal id and text one stays.  Rows without
    ``doc_id`` all stay, as do texts without words.
    """
    groups = stored(near_duplicates(documents, **limits), "groups")
    dropped = groups.filter("doc_id != component_id").select("doc_id").distinct()
    kept = rows_with_ids(documents, dropped, dropped.count(), how="left_anti")
    repeated = groups.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    repeats = repeated.count()
    if not repeats:
        return kept
    single = rows_with_ids(kept, repeated, repeats).dropDuplicates(["doc_id", "text"])
    return rows_with_ids(kept, repeated, repeats, how="left_anti").unionByName(single)

"""Document fingerprints from spot signatures.

Common words (anchors) are spread evenly through running text but are rare in
menus and lists.  Each anchor contributes one signature: the chain of content
words that follows it.  A text's fingerprint is its set of signatures, and the
likeness of two texts is the Jaccard likeness of the sets.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.llm.frames import stored
from faregrid.llm.linking import linked_groups

#: Common words of English, German, French and Spanish prose.
ANCHORS = "a an and is of the to was das der die ist und de el es est et la las le les los".split()
_BY_FIRST_LETTER = "|".join(f"{k}(?:{'|'.join(w[1:] for w in words)})" for k, words in groupby(sorted(ANCHORS), key=lambda w: w[0]))
#: Content words in a chain.
CHAIN = 2
#: A fingerprint is shown with so many of its smallest signatures.
SHOWN = 128


def spot_signatures(text: Column | str) -> Column:
    """The distinct signatures of a text as sorted 32-bit integers.

    A text without anchors has one signature, all its words in order; a null
    text or one with nothing but white space and ASCII punctuation has none.
    """
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), r"[\x00-/:-@\[-`{-\x7f]+", " ")), F.lit(" "))
    chains = _bound(words, lambda w: _bound(_content(w), lambda c: F.when(F.size(c) > 0, _chains(c)).when(F.trim(w) != "", F.array(w))))
    return F.coalesce(F.array_sort(F.array_distinct(F.transform(chains, lambda c: F.hash(c)))), F.array().cast("array<int>"))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _content(words: Column) -> Column:
    """The runs of content words that follow anchors.  Several anchors in a row count as one."""
    pieces = F.split(words, f" (?:{_BY_FIRST_LETTER})(?= )")
    return _bound(pieces, lambda p: F.filter(F.slice(p, 2, F.size(p)), lambda piece: F.length(piece) > 1))


def _chains(runs: Column) -> Column:
    """The first ``CHAIN`` words from the start of each run; a short run goes on in the next."""
    chain = lambda run, after: F.substring_index(F.trim(F.concat(run, F.coalesce(after, F.lit("")))), " ", CHAIN)
    return F.slice(F.zip_with(runs, F.slice(runs, 2, F.size(runs)), chain), 1, F.size(runs))


def fingerprint(text: Column | str) -> Column:
    """All signatures of a text, for ``likeness``."""
    return spot_signatures(text)


def shown(spots: Column | str) -> Column:
    """A fingerprint as text: its smallest signatures, then a hash of all of them."""
    first = F.transform(F.slice(spots, 1, SHOWN), lambda s: F.hex(s.cast("long") + 2**31))
    return F.array_join(F.concat(first, F.array(F.hex(F.xxhash64(spots)))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard likeness of two fingerprints, 0 to 1; two empty ones are alike."""
    both = F.size(F.array_union(a, b))
    return F.when(both == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / both)


def similar_documents(documents: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, component_id``: documents linked by a signature likeness of ``percent`` hundredths or more.

    Sets are partitioned by length: a pair can only be alike enough within one
    class of lengths or two neighbouring ones.  In a class, alike sets share one of
    their smallest signatures, so only those are posted.  Candidates are then
    compared on all signatures.  Documents with equal sets are one node.
    Those without signatures, or without ``doc_id``, are linked with nothing.
    """
    share = percent / 100
    signed = stored(documents.select("doc_id", spot_signatures("text").alias("spots")), "spots").withColumn("key", F.xxhash64("spots"))
    nodes = stored(
        signed.filter("doc_id is not null and size(spots) > 0").groupBy("key").agg(F.min_by("spots", "doc_id").alias("spots"), F.min("doc_id").alias("doc_id")),
        "spot-nodes",
    )
    size = F.size("spots")
    level = F.floor(F.log(size.cast("double")) / F.log(F.lit(1 / share)) + 1e-9) if share < 1 else size
    first = F.slice("spots", 1, (size - F.ceil(size * F.lit(share)) + 1).cast("int"))
    levels = F.array(level, level + 1)
    posted = nodes.select("doc_id", F.explode(levels).alias("level"), first.alias("first")).select("doc_id", "level", F.explode("first").alias("spot"))
    postings = stored(posted.select(F.xxhash64("level", "spot").alias("list"), "doc_id"), "spot-postings")

    def confirm(pairs: DataFrame) -> DataFrame:
        own = nodes.select("doc_id", "spots")
        both = pairs.join(own.toDF("a", "sa"), "a").join(own.toDF("b", "sb"), "b")
        near = F.least(F.size("sa"), F.size("sb")) * 100 >= percent * F.greatest(F.size("sa"), F.size("sb"))
        common = F.size(F.array_intersect("sa", "sb"))
        return both.filter(near).filter(common * 100 >= percent * (F.size("sa") + F.size("sb") - common)).select("a", "b")

    groups = linked_groups(postings, confirm).withColumnRenamed("doc_id", "node")
    named = nodes.select("key", F.col("doc_id").alias("node")).join(groups, "node", "left")
    named = named.select("key", F.coalesce("component_id", "node").alias("component_id"))
    return signed.join(named, "key", "left").select("doc_id", F.coalesce("component_id", "doc_id").alias("component_id"))

"""Drop boilerplate lines: lines whose template recurs across unrelated documents.

Lines are parsed as log lines are: a tree of fixed depth sorts them by number
of tokens and by their leading tokens.  In a leaf, a token that is frequent at
its position is constant; other tokens, and all with digits, are variable
fields.  Lines with the same constants share a template.

A template counts in how many unrelated texts it occurs.  Texts that have most
of their words in common are versions of one document and count once, so its
lines are not taken for boilerplate, however many versions there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.llm.frames import MAX_BROADCAST_IDS, rows_with_ids, stored, unused_name

#: Leading tokens that lead to a leaf, after the number of tokens.
DEPTH = 3
#: A leaf with up to so many tokens is dealt to one task; those of a larger one are counted across tasks.
LEAF_TOKENS = 20_000
#: Texts are compared on so many of their words, those with the smallest hashes.
SKETCH_WORDS = 128
#: Share of common words from which two texts are versions of one document.
VERSION_LIKENESS = 0.75
#: So many texts of a template are compared with each other at once.
WITNESSES = 32
#: A passage with so many constant tokens does not recur by chance: two unrelated texts are enough.
PASSAGE_TOKENS = 50


def _masked(token: Column) -> Column:
    return F.when(token.rlike("[0-9]"), "<*>").otherwise(token)


def _texts(documents: DataFrame) -> DataFrame:
    """``text_key, text`` of each distinct text.  Only texts with copies are moved, and of these one copy."""
    rows = documents.filter("text is not null").select(F.xxhash64("text").alias("text_key"), "doc_id", "text")
    copied = rows.groupBy("text_key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1")
    copied = stored(copied.select("text_key", "first_id"), "copied-texts")
    count = copied.count()
    firsts = rows_with_ids(rows, copied, count, "text_key", "inner").filter(F.col("doc_id").eqNullSafe(F.col("first_id")))
    firsts = stored(firsts.select("text_key", "text").dropDuplicates(["text_key"]), "first-copies")
    return rows_with_ids(rows.select("text_key", "text"), copied.select("text_key"), count, "text_key", "left_anti").union(firsts)


def _lines(texts: DataFrame) -> DataFrame:
    """``text_key, line, tokens, leaf`` for each line of each text."""
    rows = texts.select("text_key", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    rows = rows.select("text_key", "line", F.split(F.trim("content"), " ").alias("tokens"))
    leading = [_masked(F.try_element_at("tokens", F.lit(i + 1))) for i in range(DEPTH)]
    return rows.select("text_key", "line", "tokens", F.xxhash64(F.size("tokens"), *leading).alias("leaf"))


def _sketch(text: Column | str) -> Column:
    words = F.transform(F.split(F.lower(text), r"\s+"), lambda w: F.hash(w))
    return F.slice(F.array_sort(F.array_distinct(words)), 1, SKETCH_WORDS)


def _are_versions(a: Column, b: Column) -> Column:
    """Whether two sketches show texts with most of their words in common."""
    every = F.slice(F.array_sort(F.array_union(a, b)), 1, SKETCH_WORDS)
    return F.size(F.array_intersect(F.array_intersect(every, a), b)) >= VERSION_LIKENESS * F.size(every)


def _texts_needed(constants: Column, min_texts: int, min_tokens: int) -> Column:
    """How many texts must have a template: ``min_texts`` for the shortest, down to 2 for a passage."""
    fall = (min_texts - 2) / max(1, PASSAGE_TOKENS - min_tokens)
    return F.greatest(F.lit(2), F.ceil(min_texts - F.greatest(constants - min_tokens, F.lit(0)) * fall))


def _in_unrelated_texts(places: DataFrame, sketches: DataFrame) -> DataFrame:
    """``leaf, template`` of those in as many texts as they need, none of them a version of another.

    ``places`` has ``leaf, template, needed, text_key``.  In each turn the
    first text of a template counts, and all its versions go.  If few texts are
    left, all are compared with each other, which settles the template.  Of more,
    a fixed number is compared, which soon settles real boilerplate; templates
    still open take another turn.  So none is dismissed on a part of its texts,
    and no turn compares all pairs.
    """
    template = ["leaf", "template"]
    found, recurring = 0, places.select(*template).limit(0)
    while True:
        left = places.groupBy(*template, "needed").agg(F.count("*").alias("n"), F.min("text_key").alias("first"))
        left = stored(left.filter(F.col("n") + found >= F.col("needed")).select(*template, "first", "n"), "templates-left")
        count = left.count()
        if not count:
            return recurring
        found += 1
        others = places.join(F.broadcast(left) if count <= MAX_BROADCAST_IDS // 4 else left, template).filter("text_key != first")
        others = stored(others, "other-texts")
        pairs = others.select("text_key", "first").distinct()
        # Many templates have the same first text, so these sketches are few.
        firsts = left.select(F.col("first").alias("text_key")).distinct()
        firsts = stored(rows_with_ids(sketches, firsts, count, "text_key").toDF("first", "other"), "first-sketches")
        pairs = pairs.join(sketches.withColumnRenamed("sketch", "own"), "text_key")
        pairs = pairs.join(F.broadcast(firsts) if firsts.count() <= MAX_BROADCAST_IDS * 8 // (SKETCH_WORDS * 4) else firsts, "first")
        versions = stored(pairs.filter(_are_versions(F.col("own"), F.col("other"))).select("text_key", "first"), "versions")
        places = stored(others.join(versions, ["text_key", "first"], "left_anti").drop("first"), "unrelated-texts")
        many = F.col("n") > WITNESSES

        some = places.groupBy(*template, "needed", F.when(many, F.pmod("text_key", F.lit(WITNESSES))).otherwise(F.col("text_key"))).agg(F.min("text_key").alias("text_key"))
        some = some.join(sketches, "text_key").groupBy(*template, "needed").agg(F.array_sort(F.collect_list("sketch")).alias("sketches"))
        enough = lambda kept: F.size(kept) + found >= F.col("needed")
        known = lambda kept, sketch: F.exists(kept, lambda other: _are_versions(other, sketch))
        unrelated = F.aggregate(
            "sketches", F.array().cast("array<array<int>>"),
            lambda kept, sketch: F.when(enough(kept) | known(kept, sketch), kept).otherwise(F.concat(kept, F.array(sketch))),
        )
        settled = stored(some.filter(enough(unrelated)).select(*template), "recurring")
        recurring = recurring.union(settled)
        places = places.filter(many).drop("n").join(settled, template, "left_anti")


def _leaf_templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The template of each line, from lines sorted by leaf: ``spots`` found ``least`` times are constant."""

    def templates(lines: pa.Table) -> pa.RecordBatch:
        lines = lines.combine_chunks().to_batches()[0]
        sizes = pc.list_value_length(lines["spots"]).to_numpy().astype("int64")
        spots = lines["spots"].flatten()
        values = spots.fill_null(0).to_numpy()
        _, which, counts = np.unique(values, return_inverse=True, return_counts=True)
        constant = spots.is_valid().to_numpy(zero_copy_only=False) & (counts[which] >= np.repeat(lines["least"].to_numpy(), sizes))
        starts = sizes.cumsum() - sizes
        found = {"template": np.bitwise_xor.reduceat(np.where(constant, values, 0), starts), "constants": np.add.reduceat(constant.astype("int64"), starts)}
        return pa.RecordBatch.from_pydict({**{c: lines[c] for c in ("text_key", "line", "leaf")}, **found, "n_tokens": sizes})

    held = None
    for batch in batches:
        if batch.num_rows:
            lines = pa.Table.from_batches([batch])
            lines = pa.concat_tables([held, lines]) if held else lines
            leaves = lines["leaf"].to_numpy()
            # The next batch may go on with the last leaf.
            last = int(np.searchsorted(leaves, leaves[-1]))
            if last:
                yield templates(lines.slice(0, last))
            held = lines.slice(last)
    if held:
        yield templates(held)


def _large_leaf_templates(lines: DataFrame) -> DataFrame:
    """The same for leaves with too many lines for one task."""
    tokens = lines.select("text_key", "line", "leaf", "least", F.explode("spots").alias("spot"))
    constants = tokens.filter("spot is not null").groupBy("spot", "least").count().filter("count >= least")
    constants = stored(constants.select("spot", F.lit(1).alias("constant")), "constants")
    # Broadcast, they leave the tokens of a line together, so that lines and not tokens are shuffled.
    marked = rows_with_ids(tokens, constants, constants.count(), "spot", "left")
    return marked.groupBy("text_key", "line", "leaf").agg(
        F.bit_xor(F.when(F.col("constant") == 1, F.col("spot")).otherwise(0)).alias("template"),
        F.count("constant").alias("constants"), F.count("*").alias("n_tokens"),
    )


def recurring_lines(documents: DataFrame, min_texts: int = 10, min_tokens: int = 3, leaf_tokens: int = LEAF_TOKENS) -> DataFrame:
    """``text_key, line``: the lines (from 0) of each text, keyed by its xxhash64, that are boilerplate.

    A template is boilerplate if it has ``min_tokens`` tokens, at least half
    of them constant, and occurs in ``min_texts`` (2 or more) texts that are not
    versions of each other.  The more constant tokens it has, the fewer texts
    are enough.  ``leaf_tokens`` bounds what one task holds, not what is found.
    """
    needed = lambda constants: _texts_needed(constants, min_texts, min_tokens)
    texts = _texts(documents)
    lines = _lines(texts).filter(F.size("tokens") >= min_tokens)
    leaves = lines.groupBy("leaf").agg(F.count("*").alias("n"), F.max(F.size("tokens")).alias("n_tokens")).filter(F.col("n") >= needed(F.col("n_tokens")))
    leaves = stored(leaves.select("leaf", (F.col("n") * F.col("n_tokens") > leaf_tokens).alias("large")), "leaves")
    busy = stored(rows_with_ids(lines, leaves, leaves.count(), "leaf", "inner"), "lines")

    spot = lambda token, place: F.when(_masked(token) != "<*>", F.xxhash64("leaf", place, token))
    spots = busy.select("text_key", "line", "leaf", "large", needed(F.size("tokens")).cast("long").alias("least"), F.transform("tokens", spot).alias("spots"))
    small = spots.filter("not large").drop("large").repartition("leaf").sortWithinPartitions("leaf")
    small = small.mapInArrow(_leaf_templates, "text_key long, line int, leaf long, template long, constants long, n_tokens long")
    templates = small.union(_large_leaf_templates(spots.filter("large")))
    templates = templates.filter("2 * constants >= n_tokens").select("text_key", "line", "leaf", "template", needed(F.col("constants")).alias("needed"))
    templates = stored(templates, "templates")

    template = ["leaf", "template"]
    places = templates.select(*template, "needed", "text_key").distinct()
    shared = places.groupBy(*template, "needed").count().filter("count >= needed").select(*template)
    places = stored(places.join(shared, template), "places")
    keys = stored(places.select("text_key").distinct(), "texts")
    sketches = stored(rows_with_ids(texts, keys, keys.count(), "text_key").select("text_key", _sketch("text").alias("sketch")), "sketches")
    return templates.join(_in_unrelated_texts(places, sketches), template).select("text_key", "line")


def drop_recurring_lines(documents: DataFrame, **limits) -> DataFrame:
    """``documents`` without boilerplate lines (see ``recurring_lines`` for the limits).

    Every row stays, with all its columns, whatever their names; a text that is
    all boilerplate becomes empty.  A null text stays null.  Repeated texts count
    once and all lose the same lines.  ``n_chars``, if there is such a column, is
    counted anew for changed texts.
    """
    columns = documents.columns
    key, dropped = unused_name(documents, "text_key"), unused_name(documents, "dropped_lines")
    lines = recurring_lines(documents, **limits).groupBy("text_key").agg(F.collect_set("line").alias("dropped_lines"))
    lines = stored(lines.toDF(key, dropped), "dropped")
    joined = documents.withColumn(key, F.xxhash64("text")).join(
        F.broadcast(lines) if lines.count() <= MAX_BROADCAST_IDS // 8 else lines, key, "left"
    )
    kept = F.filter(F.split("text", "\n"), lambda l, i: ~F.array_contains(dropped, i))
    changed = F.col(dropped).isNotNull()
    joined = joined.withColumn("text", F.when(changed, F.array_join(kept, "\n")).otherwise(F.col("text")))
    if "n_chars" in columns:
        joined = joined.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return joined.select(*columns)

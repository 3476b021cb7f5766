"""Byte-level BPE ids of whole texts, and back.

A long text is cut into overlapping chunks, which are split into pre-tokens in
parallel.  A chunk may start inside a pre-token, but where it and the chunk
before it both start a pre-token, they agree from there on.  The text is
stitched at the first such place of each overlap, and the pieces between these
places are encoded in parallel.  Decoding joins the bytes of the ids.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Splits a text into pre-tokens.  Whether one starts at a place depends only on the text from there on.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that a chunk adds to its text, and those that it shares with the next chunk.
STRIDE = 32_768
OVERLAP = 512
#: Pre-token starts this close to the end of a chunk are not relied on, as the pattern may look further.
MARGIN = 8


def _portions(batches: Iterator[pa.Array], rows: int = 500) -> Iterator[pa.Array]:
    """Fewer rows at a time, so that ids of few texts are held twice."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


@lru_cache(maxsize=4)
def _encoding(ranks: str, pattern: str):
    """The tokenizer of a rank file, loaded once per worker."""
    import tiktoken

    with open(ranks, "rb") as lines:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def encode(text: Column | str, ranks: str, pattern: str = PATTERN) -> Column:
    """Ids of a text that is encoded as one piece; null for null."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _encoding(ranks, pattern)
        for texts in _portions(batches):
            found = [encoding.encode_to_numpy(t.as_py()).astype("int32") if t.is_valid else None for t in texts]
            ends = np.cumsum([0, *[0 if f is None else len(f) for f in found]], dtype="int32")
            flat = np.concatenate([f for f in found if f is not None] or [np.zeros(0, "int32")])
            missing = pa.array([f is None for f in found], "bool")
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(flat), mask=missing)

    return ids(text)


def decode(ids: Column | str, ranks: str, pattern: str = PATTERN) -> Column:
    """The bytes that ids stand for; null for null."""

    @F.arrow_udf("binary")
    def joined(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _encoding(ranks, pattern)
        for rows in _portions(batches):
            # One row at a time becomes Python numbers, which take far more memory.
            yield pa.array([encoding.decode_bytes(r.values.to_numpy().tolist()) if r.is_valid else None for r in rows], "binary")

    return joined(ids)


def _shared_starts(part: Column, stride: int, overlap: int, pattern: str) -> Column:
    """Pre-token starts in both overlaps of a chunk: ``head`` from its own start, ``tail`` from that of the next chunk."""

    @F.arrow_udf("struct<head: array<int>, tail: array<int>>")
    def starts(parts: pa.Array) -> pa.Array:
        import regex

        split, rows = regex.compile(pattern), []
        for text in parts.to_pylist():
            at = [m.start() for m in split.finditer(text)] + [len(text)]
            sure = len(text) - MARGIN if len(text) == stride + overlap else len(text)
            rows.append({"head": [p for p in at if p <= overlap], "tail": [p - stride for p in at if stride <= p <= sure]})
        return pa.array(rows, pa.struct([("head", pa.list_(pa.int32())), ("tail", pa.list_(pa.int32()))]))

    return starts(part)


def _long_texts(texts: DataFrame, ranks: str, pattern: str, stride: int, overlap: int) -> DataFrame:
    """``text_key, ids`` of each distinct text in ``texts`` (``text_key, text``)."""
    strides = texts.select("text_key", F.regexp_extract_all("text", F.lit(f"(?s).{{1,{stride}}}"), F.lit(0)).alias("s"))
    with_overlap = F.transform("s", lambda part, i: F.concat(part, F.coalesce(F.left(F.get("s", i + 1), F.lit(overlap)), F.lit(""))))
    chunks = strides.select("text_key", F.posexplode(with_overlap).alias("chunk", "part"))
    # Copies of a text are encoded once; the grouping also deals its chunks to different tasks.
    chunks = chunks.groupBy("text_key", "chunk").agg(F.first("part").alias("part"))

    order = Window.partitionBy("text_key").orderBy("chunk")
    shared = chunks.select("text_key", "chunk", _shared_starts(F.col("part"), stride, overlap, pattern).alias("at"))
    last = F.lead("chunk").over(order).isNull()
    meeting = F.array_min(F.array_intersect("at.tail", F.lead("at.head").over(order)))
    cuts = shared.select("text_key", "chunk", last.alias("last"), meeting.alias("meeting"))
    cuts = cuts.select(
        "text_key", "chunk",
        F.coalesce(F.lag("meeting").over(order), F.lit(0)).alias("start"),
        F.when(~F.col("last"), F.col("meeting") + stride).alias("end"),
        F.bool_and(F.col("last") | F.col("meeting").isNotNull()).over(Window.partitionBy("text_key")).alias("stitched"),
    )

    pieces = chunks.join(cuts, ["text_key", "chunk"])
    piece = F.substr("part", F.col("start") + 1, F.coalesce("end", F.length("part")) - F.col("start"))
    pieces = pieces.select(
        "text_key", "chunk",
        encode(F.when(F.col("stitched"), piece), ranks, pattern).alias("ids"),
        F.when(~F.col("stitched"), F.left("part", F.lit(stride))).alias("rest"),
    )
    joined = pieces.groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("chunk", "ids", "rest"))).alias("p"))
    # A pre-token can be longer than an overlap; such a text is put together again and encoded as one piece.
    whole = F.when(F.col("p")[0]["rest"].isNotNull(), F.array_join("p.rest", ""))
    return joined.select("text_key", F.coalesce(encode(whole, ranks, pattern), F.flatten("p.ids")).alias("ids"))


def encode_documents(
    documents: DataFrame, ranks: str, pattern: str = PATTERN, stride: int = STRIDE, overlap: int = OVERLAP
) -> DataFrame:
    """``doc_id, ids`` of the whole text of each row, as the tiktoken library encodes it without special tokens.

    ``ranks`` is the path of a ``.tiktoken`` file that every worker can read.
    ``pattern`` must not look behind a match.  A null or empty text has no ids
    (an empty array).  Repeated rows and rows without ``doc_id`` are kept like
    any other; further columns are ignored.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    short = rows.filter(F.length("text") <= stride + overlap).select("doc_id", encode("text", ranks, pattern).alias("ids"))
    long = rows.filter(F.length("text") > stride + overlap).withColumn("text_key", F.sha2("text", 256))
    ids = _long_texts(long.select("text_key", "text"), ranks, pattern, stride, overlap)
    return short.unionByName(long.select("doc_id", "text_key").join(ids, "text_key").select("doc_id", "ids"))


def decode_documents(encoded: DataFrame, ranks: str, pattern: str = PATTERN) -> DataFrame:
    """``encoded`` with ``bytes``, the UTF-8 text that its ``ids`` stand for."""
    return encoded.withColumn("bytes", decode("ids", ranks, pattern))

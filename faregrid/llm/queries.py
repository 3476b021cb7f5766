"""The text operators applied to whole tables in a folder, as registered queries."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.llm.byte_bpe import decode_documents, encode_documents
from faregrid.llm.decontamination import find_passages
from faregrid.llm.document_order import with_next
from faregrid.llm.line_templates import drop_recurring_lines
from faregrid.llm.manifest import manifest, row_digest
from faregrid.llm.near_duplicates import near_duplicates
from faregrid.llm.page_text import extract_pages
from faregrid.llm.phrase_mining import mine_phrases
from faregrid.llm.quality_ranking import score_documents, train
from faregrid.llm.source_mixing import mix_sources
from faregrid.llm.spot_signatures import fingerprint, likeness, shown
from faregrid.llm.token_counts import count_tokens
from faregrid.sources.tables import read_table


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every document; ``tokenizer`` defaults to a model in the folder that TOKENIZER_DIR names."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, folder, "documents"), path)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of sources takes from every document."""
    mix = mix_sources(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by their 4-word shingles; the one with the smallest id of each group is kept."""
    groups = near_duplicates(read_table(spark, folder, "documents"), words=4)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without lines whose template recurs across them."""
    return drop_recurring_lines(read_table(spark, folder, "documents"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(read_table(spark, folder, "pages"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark passages, and where."""
    return find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def in_held_out_fold(doc_id: Column | str) -> Column:
    """Whether a document is kept from training: a fixed quarter, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, label`` of the labelled documents that may be learned from."""
    labels = read_table(spark, folder, "labels").filter(~in_held_out_fold("doc_id"))
    return labels.select("doc_id", F.col("quality").alias("label"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from labelled ones outside of the held-out fold."""
    documents = read_table(spark, folder, "documents")
    scored = score_documents(documents, train(documents, quality_labels(spark, folder)))
    return scored.select("doc_id", in_held_out_fold("doc_id").alias("held_out"), "score", "predicted")


def fingerprint_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose second half comes from the next document."""
    texts = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(texts, ["text"], {"spots": fingerprint("text")})
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), size - half), F.substr("next_text", F.lit(1), half))
    pairs = pairs.select("doc_id", size.cast("long").alias("n_chars"), edited.alias("edited"), "spots", "next_spots")
    pairs = pairs.withColumn("edited_spots", fingerprint("edited"))
    return pairs.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        shown("spots").alias("fingerprint"), shown("edited_spots").alias("edited_fingerprint"),
        likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"),
        likeness(F.col("spots"), F.col("next_spots")).alias("near_next"),
    )


def document_token_ids(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes that they decode to.

    ``ranks`` defaults to a file in the folder that TOKENIZER_DIR names.
    """
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    rows = decode_documents(encode_documents(read_table(spark, folder, "documents"), path), path)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return rows.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle manifest of all documents, checked against rows of which some have a wrong length.

    One in seven documents, by checksum of the id, is presented with ``n_chars`` off by one.
    """
    documents = read_table(spark, folder, "documents")
    wrong = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    length = F.when(wrong, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    leaves = documents.select(
        F.col("lang").alias("tree"), F.col("doc_id").alias("item"),
        row_digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf"),
        row_digest("doc_id", "source", "lang", length, "text").alias("presented"),
    )
    return manifest(leaves).select(
        F.col("item").alias("doc_id"), "leaf", "subroot", "root", F.sha2("siblings", 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language in the documents."""
    return mine_phrases(read_table(spark, folder, "documents"))

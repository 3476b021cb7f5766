"""Prepare a training corpus: quality, boilerplate lines, near duplicates, benchmark leaks, source mix.

Each stage takes the documents that the one before kept and is written as
Parquet before the next one starts, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faregrid.llm.decontamination import drop_contaminated
from faregrid.llm.frames import stored
from faregrid.llm.line_templates import drop_recurring_lines
from faregrid.llm.near_duplicates import drop_near_duplicates
from faregrid.llm.quality_ranking import score_documents, train
from faregrid.llm.queries import quality_labels
from faregrid.llm.source_mixing import mixed_documents
from faregrid.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = train(read_table(spark, sf_dir, "documents"), quality_labels(spark, sf_dir))
    return score_documents(docs, model).filter("predicted = 1").select(*docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines whose template recurs across documents."""
    return drop_recurring_lines(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights; ``copy`` numbers the repeats."""
    return mixed_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("boilerplate lines", drop_boilerplate_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

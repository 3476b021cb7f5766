"""Structured Streaming jobs over landing folders.

* :func:`clean_stream` - raw Parquet batches in, rows of ``silver.stg_trips``
  out; each row is judged alone, so there is no state and late rows are kept
  like any other.
* :func:`publish_stream` - raw batches in; the fact and all marts out, checked
  first and kept current from stored partial sums.
* :func:`mart_stream` - raw batches in, one of the three marts kept current.
  The stream keeps per-group partial sums and counts in the state store
  (complete output mode, no watermark: a late row updates its own month
  however old), and each micro-batch rewrites the small mart table from the
  full aggregate with exact means.  The groups are bounded by months x labels
  or by zones, so the state stays small however many trips arrive.
* :func:`ingest_file_stream` - raw CSV files in, ``raw.taxi_trips`` rows out.
  Each micro-batch names its new files; the batch parser reads exactly those.

Rows are added as one named batch per micro-batch, so one that is replayed
after a restart replaces its own rows.

Progress lives in the checkpoint folder, so a stopped job resumes where it
left off; ``available_now`` runs process what has landed and stop.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from faregrid.operators import marts
from faregrid.operators.cleaning import clean_exact
from faregrid.plans.incremental import publish_batch
from faregrid.plans.ingest import BAD_LINES_TABLE, QUARANTINE_LAYER
from faregrid.schemas import RAW_SCHEMA
from faregrid.session import compilable_methods
from faregrid.sources.catalog import Warehouse
from faregrid.sources.trip_csv import parse_files


def _run(spark: SparkSession, writer, available_now: bool):
    if not available_now:
        return writer.start()
    with compilable_methods(spark):
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    return query


def raw_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    # Batches may land in their own sub-folders.
    reader = spark.readStream.schema(RAW_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _name(checkpoint: str, batch_id: int) -> str:
    """Name of a micro-batch in the tables it fills; streams with other checkpoint folders have others."""
    return f"s{zlib.crc32(checkpoint.encode()):08x}-{batch_id}"


def clean_stream(
    spark: SparkSession,
    landing: str,
    warehouse: Warehouse,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Append the canonical silver rows of newly landed raw files to ``silver.stg_trips``."""

    def append(batch: DataFrame, batch_id: int) -> None:
        warehouse.add_batch(clean_exact(batch), "silver", "stg_trips", _name(checkpoint, batch_id))

    raw = raw_stream(spark, landing, files_per_batch)
    return _run(spark, raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append), available_now)


def publish_stream(
    spark: SparkSession,
    landing: str,
    warehouse: Warehouse,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    hold_back: bool = True,
):
    """Check and publish newly landed raw files in the fact and all marts, beside batches of other runs.

    The dimensions must be stored before.  A micro-batch that fails a gold
    check is held back as by :func:`faregrid.plans.incremental.publish_batch`.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_batch(warehouse, batch, _name(checkpoint, batch_id), hold_back)

    raw = raw_stream(spark, landing, files_per_batch)
    return _run(spark, raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish), available_now)


MART_SPECS: dict[str, tuple[Callable, Callable, list[str], list[str]]] = {
    "mart_monthly_summary": (
        lambda fact, lk: marts.monthly_labelled(fact, lk["vendor_lookup"], lk["rate_lookup"]),
        marts.finish_monthly,
        marts.MONTHLY_KEYS,
        marts.MONTHLY_MEASURES,
    ),
    "mart_payment_breakdown": (
        lambda fact, lk: marts.join_payment(fact, lk["payment_lookup"]),
        marts.finish_payment,
        marts.PAYMENT_KEYS,
        marts.PAYMENT_MEASURES,
    ),
    "mart_top_zones": (
        lambda fact, lk: marts.join_location(fact, lk["zone_lookup"]),
        marts.finish_zones,
        marts.ZONE_KEYS,
        marts.ZONE_MEASURES,
    ),
}


def mart_stream(
    spark: SparkSession,
    mart: str,
    landing: str,
    lookups: dict[str, DataFrame],
    warehouse: Warehouse,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Keep ``mart.<mart>`` current while raw trips land (stream-static lookup joins)."""
    label, finish, keys, measures = MART_SPECS[mart]
    labelled = label(clean_exact(raw_stream(spark, landing, files_per_batch)), lookups)
    partials = labelled.groupBy(*keys).agg(*marts.partial_aggs(measures))

    def publish(batch: DataFrame, batch_id: int) -> None:
        warehouse.write(finish(batch), "mart", mart)

    writer = partials.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _run(spark, writer, available_now)


def ingest_file_stream(
    spark: SparkSession,
    watched: str,
    warehouse: Warehouse,
    checkpoint: str,
    files_per_batch: int = 100,
    available_now: bool = True,
):
    """Land each new CSV file of ``watched`` once: rows in ``raw.taxi_trips``, bad lines in ``quarantine.bad_trip_lines``."""
    # One row per new file: only the path is selected, so file contents are
    # not read by the stream itself; the batch parser reads each file once.
    arrivals = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(watched)
        .select("path")
    )

    def land(batch: DataFrame, batch_id: int) -> None:
        paths = sorted(r.path for r in batch.collect())
        if not paths:
            return
        rows, bad = parse_files(spark, paths)
        name = _name(checkpoint, batch_id)
        warehouse.add_batch(rows.drop("file_name"), "raw", "taxi_trips", name)
        warehouse.add_batch(bad, QUARANTINE_LAYER, BAD_LINES_TABLE, name)

    writer = arrivals.writeStream.option("checkpointLocation", checkpoint).foreachBatch(land)
    return _run(spark, writer, available_now)

"""Daily runs on newly delivered trips: check a batch, then publish it in the fact and all marts.

For each batch the run

1. cleans it and adds it to ``silver.stg_trips``;
2. runs the silver and gold checks on its rows and on the dimensions.  A failed
   gold check holds the batch back: the fact and the marts stay as they were;
3. adds its rows to ``gold.fct_trips``, divided by pickup month, and their
   partial sums to ``gold.trip_sums``;
4. builds the three marts from the partial sums of all batches, so no trip is
   read again, and runs the mart checks.  Of the monthly summary, only months
   that the batch touches are written;
5. adds the outcome to ``quality.batches`` and the failures of its checks to
   ``quality.batch_checks``, where counts add up over batches.

A batch that comes again, after a stop or with corrections, replaces the rows
and sums that it brought before.  Rows of a full refresh stay in the tables.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from faregrid.functions import month_start
from faregrid.operators.cleaning import clean_exact
from faregrid.operators.marts import trip_cube
from faregrid.operators.projections import dimension_copy, fact_projection
from faregrid.operators.quality import REPORT_SCHEMA, standard_checks
from faregrid.plans.refresh import build_marts, trip_sums
from faregrid.sources.catalog import Warehouse
from faregrid.sources.seeds import seed_load

log = logging.getLogger(__name__)

BATCH_COLUMN = "ingest_batch"
QUALITY_LAYER, BATCHES_TABLE, CHECKS_TABLE = "quality", "batches", "batch_checks"
DIMENSIONS = ("dim_locations", "dim_vendor", "dim_rate")


@dataclass(frozen=True)
class BatchOutcome:
    """What became of a batch; failed checks are those with failures above zero."""

    batch: str
    raw_rows: int
    valid_rows: int
    failed_silver_checks: int
    failed_gold_checks: int
    failed_mart_checks: int
    published: bool


OUTCOME = (
    "batch string, raw_rows long, valid_rows long, failed_silver_checks long, "
    "failed_gold_checks long, failed_mart_checks long, published boolean"
)


def _all(*steps: Callable) -> list:
    """Results of independent steps, run side by side; the first error is raised when all have ended."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [done.result() for done in [pool.submit(step) for step in steps]]


def load_dimensions(warehouse: Warehouse, seeds: dict[str, DataFrame], dated: date | None = None) -> None:
    """Store the lookups, and the location dimension made from them, in gold."""
    seed_load(warehouse, seeds, dated=dated)
    warehouse.write(dimension_copy(warehouse.read("gold", "taxi_zones")), "gold", "dim_locations", dated)


def _publish_marts(warehouse: Warehouse, months: set[str], dated: date | None) -> dict[str, DataFrame]:
    """Bring the stored marts up to date with the fact, which changed in ``months``; returns them read back."""
    marts = build_marts(warehouse)
    monthly = marts.pop("mart_monthly_summary")
    steps = [lambda: warehouse.replace_months(monthly, "mart", "mart_monthly_summary", F.to_date("ride_month"), months, dated)]
    steps += [lambda name=name, mart=mart: warehouse.write(mart, "mart", name, dated) for name, mart in marts.items()]
    _all(*steps)
    return {name: warehouse.read("mart", name) for name in ("mart_monthly_summary", *marts)}


def publish_batch(
    warehouse: Warehouse, raw: DataFrame, batch: str, hold_back: bool = True, dated: date | None = None
) -> BatchOutcome:
    """Clean, check and publish the raw trips of one batch; see the module for the steps.

    With ``hold_back=False`` failed checks are only reported.  ``dated`` is the
    date of the new table versions, today by default.
    """
    spark, suites = warehouse.spark, standard_checks()
    arrived, kept = Observation(), Observation()
    cleaned = clean_exact(raw.observe(arrived, F.count(F.lit(1)).alias("n"))).observe(kept, F.count(F.lit(1)).alias("n"))
    warehouse.add_batch(cleaned, "silver", "stg_trips", batch)
    rows = warehouse.read("silver", "stg_trips", batch=batch)

    gold = {"fct_trips": fact_projection(rows), **{t: warehouse.read("gold", t) for t in DIMENSIONS}}
    silver_report, gold_report = _all(
        lambda: suites["silver"].report(spark, {"stg_trips": rows}).collect(), lambda: suites["gold"].report(spark, gold).collect()
    )
    report = silver_report + gold_report
    failed = {layer: sum(not r.passed for r in report if r.layer == layer) for layer in ("silver", "gold")}
    published = not (hold_back and failed["gold"])
    mart_report = []
    if published:
        before = warehouse.current("gold", "fct_trips")
        if before:
            trip_sums(warehouse)  # of the rows so far
        month = F.to_date(month_start("tpep_pickup_datetime"))
        note = f"{batch}-{uuid.uuid4().hex[:12]}"
        fact, _ = _all(
            lambda: warehouse.add_batch(fact_projection(rows), "gold", "fct_trips", batch, month, dated, note),
            lambda: warehouse.add_batch(trip_cube(rows), "gold", "trip_sums", batch, dated=dated, note=note),
        )
        touched = {p.month for version in (before, fact) if version for p in version.parts if p.batch == batch and p.month}
        mart_report = suites["mart"].report(spark, _publish_marts(warehouse, touched, dated)).collect()

    outcome = BatchOutcome(
        batch, int(arrived.get["n"]), int(kept.get["n"]), failed["silver"], failed["gold"],
        sum(not r.passed for r in mart_report), published,
    )
    checks = spark.createDataFrame(report + mart_report, REPORT_SCHEMA)
    outcomes = spark.createDataFrame([tuple(asdict(outcome).values())], OUTCOME)
    _all(
        lambda: warehouse.add_batch(checks.withColumn("batch", F.lit(batch)).coalesce(1), QUALITY_LAYER, CHECKS_TABLE, batch),
        lambda: warehouse.add_batch(outcomes.coalesce(1), QUALITY_LAYER, BATCHES_TABLE, batch),
    )
    log.info("batch %s: %s", batch, "published" if published else "held back")
    return outcome


def batch_check_totals(warehouse: Warehouse) -> DataFrame:
    """Failures of each fact check, added up over all batches, and the number of batches that failed it.

    Only row counts add up: a value outside of the accepted ones counts once for each batch that has it.
    """
    checks = warehouse.read(QUALITY_LAYER, CHECKS_TABLE).filter("table_name IN ('stg_trips', 'fct_trips')")
    totals = [F.sum("failures").alias("failures"), F.count_if(~F.col("passed")).alias("failed_batches")]
    return checks.groupBy("layer", "table_name", "check_name", "column_name").agg(*totals)


class IncrementalRun:
    """Publishes the batches of a landing folder, ``<landing>/ingest_batch=<n>/``, in order and each once."""

    def __init__(self, warehouse: Warehouse, landing: str, seeds: dict[str, DataFrame], hold_back: bool = True):
        self.wh = warehouse
        self.hold_back = hold_back
        self.spark = warehouse.spark
        self.landing = landing.rstrip("/")
        if not all(warehouse.exists("gold", t) for t in (*DIMENSIONS, "payment_types")):
            load_dimensions(warehouse, seeds)

    def landed_batches(self) -> list[int]:
        """Batch numbers present in the landing folder, by the names of its sub-folders."""
        names = self.wh.folder_names(self.landing)
        return sorted(int(n.partition("=")[2]) for n in names if n.startswith(f"{BATCH_COLUMN}="))

    def done_batches(self) -> set[int]:
        """Batches published or held back; a held-back one is processed again only on request."""
        return {int(b) for b in self.wh.batches(QUALITY_LAYER, BATCHES_TABLE) if b.isdigit()}

    def process(self, batch: int) -> BatchOutcome:
        return publish_batch(self.wh, self.spark.read.parquet(f"{self.landing}/{BATCH_COLUMN}={batch}"), str(batch), self.hold_back)

    def run(self) -> list[BatchOutcome]:
        """Process every landed batch not yet done."""
        done = self.done_batches()
        return [self.process(batch) for batch in self.landed_batches() if batch not in done]

    def silver(self) -> DataFrame:
        return self.wh.read("silver", "stg_trips")

    def fact(self) -> DataFrame:
        return self.wh.read("gold", "fct_trips")

    def monthly_mart(self) -> DataFrame:
        return self.wh.read("mart", "mart_monthly_summary").orderBy(F.asc_nulls_last("ride_month"))

"""The daily full refresh as one Spark job: raw, silver, seeds, gold, marts, with checks.

Order and gating:

1. create the ``raw``, ``silver``, ``gold`` and ``mart`` layers;
2. store ``raw.taxi_trips``;
3. build ``silver.stg_trips`` (a failure stops the run) and
   ``silver.stg_trips_spark`` (a failure is reported, the run goes on);
4. run the silver checks - advisory, reported only;
5. store the four seeds and build ``gold.fct_trips`` and ``gold.dim_locations``;
6. run the gold checks - any failure stops the run before the marts;
7. build the three marts and run the mart checks.

Every table is replaced in full and every later step reads the table the
earlier step stored, so a run stopped part-way is repaired by running again:
the second run rewrites each table from its inputs and ends with the same
tables and verdicts as one uninterrupted run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from faregrid.operators.cleaning import clean_exact, clean_float
from faregrid.operators.marts import marts_from_cube, trip_cube
from faregrid.operators.projections import dimension_copy, fact_projection
from faregrid.operators.quality import REPORT_SCHEMA, standard_checks
from faregrid.sources.catalog import Warehouse
from faregrid.sources.seeds import SEED_TABLES

log = logging.getLogger(__name__)

TABLES_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


class RefreshStopped(Exception):
    """Raised by a progress hook to stop a run part-way."""


def _together(*steps: Callable[[], None]) -> list[BaseException | None]:
    """Run independent steps as concurrent Spark jobs; returns each step's error or None.

    Small tables leave most task slots idle, so independent writes and
    checks are submitted together and Spark schedules their tasks side by
    side.
    """
    def guarded(step):
        try:
            step()
            return None
        except BaseException as exc:  # reported to the caller, which decides
            return exc

    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        return list(pool.map(guarded, steps))


def trip_sums(wh: Warehouse) -> DataFrame:
    """Partial sums of the stored fact, from one pass over it.

    They are stored as ``gold.trip_sums``, whose note names the version of the
    fact or equals its note, and computed anew if the fact changed otherwise.
    """
    fact, sums = wh.current("gold", "fct_trips"), wh.current("gold", "trip_sums")
    if sums is None or sums.note not in {fact.key, fact.note} - {None}:
        wh.write(trip_cube(wh.read("gold", "fct_trips")), "gold", "trip_sums", note=fact.key)
    return wh.read("gold", "trip_sums")


def build_marts(wh: Warehouse) -> dict[str, DataFrame]:
    """The three marts from the partial sums of the fact and the stored dimensions."""
    return marts_from_cube(trip_sums(wh), *[wh.read("gold", t) for t in ("dim_vendor", "dim_rate", "payment_types", "dim_locations")])


@dataclass
class RefreshResult:
    tables: list[tuple[str, str, int]] = field(default_factory=list)
    checks: list[tuple] = field(default_factory=list)
    verdict: str = "running"
    notes: list[str] = field(default_factory=list)

    def tables_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.tables, TABLES_SCHEMA)

    def checks_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.checks, REPORT_SCHEMA)


class FullRefresh:
    """One refresh run over a warehouse.

    ``raw_step`` stores ``raw.taxi_trips`` (from a DataFrame, or from CSV
    files); ``on_table`` is called after each table is written and may raise
    :class:`RefreshStopped` to stop the run.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        raw_step: Callable[[Warehouse], None],
        seeds: dict[str, DataFrame],
        on_table: Callable[[str], None] | None = None,
    ):
        self.wh = warehouse
        self.spark = warehouse.spark
        self.raw_step = raw_step
        self.seeds = seeds
        self.on_table = on_table or (lambda name: None)
        self.result = RefreshResult()
        self.suites = standard_checks()

    # -- helpers -----------------------------------------------------------

    def _written(self, layer: str, name: str) -> None:
        self._written_all([(layer, name)])

    def _written_all(self, tables: list[tuple[str, str]]) -> None:
        """Record written tables with their row counts."""
        counts: dict[tuple[str, str], int] = {}

        def count(layer: str, name: str) -> None:
            counts[(layer, name)] = self.wh.row_count(layer, name)

        self._raise_first(_together(*[(lambda t=t: count(*t)) for t in tables]))
        for layer, name in tables:
            self.result.tables.append((layer, f"{layer}.{name}", counts[(layer, name)]))
            self.on_table(f"{layer}.{name}")

    def _write(self, df: DataFrame, layer: str, name: str) -> None:
        self.wh.write(df, layer, name, count=True)
        self._written(layer, name)

    def _run_checks(self, layer: str, tables: dict[str, DataFrame | None]) -> list[tuple]:
        rows = [tuple(r) for r in self.suites[layer].report(self.spark, tables).collect()]
        self.result.checks.extend(rows)
        return rows

    # -- the run -----------------------------------------------------------

    def run(self) -> RefreshResult:
        r = self.result
        self.wh.create_layers()
        self.raw_step(self.wh)
        self._written("raw", "taxi_trips")
        raw = self.wh.read("raw", "taxi_trips")

        (exact_error,) = _together(lambda: self.wh.write(clean_exact(raw), "silver", "stg_trips", count=True))
        if isinstance(exact_error, RefreshStopped):
            raise exact_error
        if exact_error is not None:  # a failed canonical build stops the run
            r.verdict = "failed: silver.stg_trips did not build"
            r.notes.append(repr(exact_error))
            self._skip_checks(["silver", "gold", "mart"])
            return r
        self._written("silver", "stg_trips")
        (float_error,) = _together(lambda: self.wh.write(clean_float(raw), "silver", "stg_trips_spark", count=True))
        if isinstance(float_error, RefreshStopped):
            raise float_error
        if float_error is None:
            self._written("silver", "stg_trips_spark")
        else:  # reported, not blocking
            r.notes.append(f"silver.stg_trips_spark failed: {float_error!r}")

        stg = self.wh.read("silver", "stg_trips")
        silver_rows: list[tuple] = []

        def silver_checks() -> None:
            silver_rows.extend(self._run_checks("silver", {"stg_trips": stg}))

        gold_writes = [
            (lambda seed=seed, table=table: self.wh.write(self.seeds[seed], "gold", table, count=True))
            for seed, table in SEED_TABLES.items()
        ]
        errors = _together(silver_checks, lambda: self.wh.write(fact_projection(stg), "gold", "fct_trips", count=True), *gold_writes)
        if errors[0] is not None:
            r.notes.append(f"silver checks did not run: {errors[0]!r}")
            self._skip_checks(["silver"])
        self._raise_first(errors[1:])
        if any(row[6] is False for row in silver_rows):
            r.notes.append("silver checks failed (advisory)")
        self._written_all([("gold", table) for table in SEED_TABLES.values()] + [("gold", "fct_trips")])
        self._write(dimension_copy(self.wh.read("gold", "taxi_zones")), "gold", "dim_locations")

        gold = {
            "fct_trips": self.wh.read("gold", "fct_trips"),
            "dim_locations": self.wh.read("gold", "dim_locations"),
            "dim_vendor": self.wh.read("gold", "dim_vendor"),
            "dim_rate": self.wh.read("gold", "dim_rate"),
        }
        gold_rows = self._run_checks("gold", gold)
        if any(row[6] is not True for row in gold_rows):
            r.verdict = "stopped: gold checks failed, marts not built"
            self._skip_checks(["mart"])
            return r

        built = build_marts(self.wh)
        errors = _together(*[(lambda n=n, df=df: self.wh.write(df, "mart", n, count=True)) for n, df in built.items()])
        self._raise_first(errors)
        self._written_all([("mart", name) for name in built])
        marts = {n: self.wh.read("mart", n) for n in ("mart_monthly_summary", "mart_payment_breakdown", "mart_top_zones")}
        mart_rows = self._run_checks("mart", marts)
        r.verdict = "passed" if all(row[6] for row in mart_rows) else "failed: mart checks failed"
        return r

    @staticmethod
    def _raise_first(errors: list[BaseException | None]) -> None:
        for error in errors:
            if error is not None:
                raise error

    def _skip_checks(self, layers: list[str]) -> None:
        for layer in layers:
            tables = {t: None for t in self.suites[layer].tables()}
            self._run_checks(layer, tables)


def raw_from_dataframe(raw: DataFrame) -> Callable[[Warehouse], None]:
    """Raw step that stores a DataFrame unchanged as ``raw.taxi_trips``."""

    def step(wh: Warehouse) -> None:
        wh.write(raw, "raw", "taxi_trips", count=True)

    return step


def full_refresh(
    warehouse: Warehouse,
    raw: DataFrame,
    seeds: dict[str, DataFrame],
    on_table: Callable[[str], None] | None = None,
) -> RefreshResult:
    """Rebuild every layer from one raw trip DataFrame and the four seeds."""
    result = FullRefresh(warehouse, raw_from_dataframe(raw), seeds, on_table).run()
    log.info("full refresh: %s", result.verdict)
    return result


def rerun_after_stop(
    warehouse: Warehouse,
    raw_step: Callable[[Warehouse], None],
    seeds: dict[str, DataFrame],
) -> RefreshResult:
    """Start a refresh again after a stopped run.

    Every table of the stopped run - finished, partial or not started - is
    rewritten in full from its inputs, so nothing of the stopped run survives
    and the tables equal those of one uninterrupted run.
    """
    return FullRefresh(warehouse, raw_step, seeds).run()

"""Landing raw CSV trip files in the raw layer, with unreadable lines kept apart."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from faregrid.sources.catalog import Warehouse
from faregrid.sources.trip_csv import bad_lines, parse_files

log = logging.getLogger(__name__)

QUARANTINE_LAYER = "quarantine"
BAD_LINES_TABLE = "bad_trip_lines"


def raw_ingest(warehouse: Warehouse, path: str) -> int:
    """Store every accepted line of the files under ``path`` as ``raw.taxi_trips``.

    The table is replaced, so a second run with the same files leaves the same
    rows.  Bad lines go to ``quarantine.bad_trip_lines`` with file and line
    number.  Returns the loaded row count, counted during the write.
    """
    rows, bad = parse_files(warehouse.spark, path)
    obs = Observation("raw_ingest")
    warehouse.write(rows.drop("file_name").observe(obs, F.count(F.lit(1)).alias("rows")), "raw", "taxi_trips")
    loaded = int(obs.get["rows"])
    warehouse.write(bad, QUARANTINE_LAYER, BAD_LINES_TABLE)
    log.info("raw.taxi_trips: %d rows loaded from %s", loaded, path)
    return loaded


def quarantine_bad_lines(warehouse: Warehouse, path: str) -> DataFrame:
    """Store the unreadable lines of the files under ``path``; returns the stored table."""
    warehouse.write(bad_lines(warehouse.spark, path), QUARANTINE_LAYER, BAD_LINES_TABLE)
    return warehouse.read(QUARANTINE_LAYER, BAD_LINES_TABLE)


def raw_from_files(path: str):
    """Raw step of a refresh that ingests CSV trip files."""

    def step(wh: Warehouse) -> None:
        raw_ingest(wh, path)

    return step

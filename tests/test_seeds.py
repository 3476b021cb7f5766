"""Seed files read from CSV keep their labels exactly and load row for row."""

from __future__ import annotations

import os
import tempfile

from faregrid.sources.catalog import Warehouse
from faregrid.sources.seeds import SEED_TABLES, read_seed_csv, seed_load


def test_seed_csv_keeps_labels_and_repeated_keys(spark):
    folder = tempfile.mkdtemp(prefix="faregrid-seed-")
    path = os.path.join(folder, "rate_lookup.csv")
    # Made-up rate codes: a shared label, a trailing space and a repeated key.
    with open(path, "w", encoding="utf-8") as f:
        f.write("rate_id,rate_description\n1,Metered fare\n2,Airport fare\n3,Airport fare\n4,Agreed fare \n4,agreed fare\n")
    df = read_seed_csv(spark, path, "rate_lookup")
    rows = [tuple(r) for r in df.collect()]
    assert rows == [(1, "Metered fare"), (2, "Airport fare"), (3, "Airport fare"), (4, "Agreed fare "), (4, "agreed fare")]

    wh = Warehouse(spark, root=tempfile.mkdtemp(prefix="faregrid-wh-"))
    seeds = {name: df for name in SEED_TABLES}
    written = seed_load(wh, seeds)
    assert written == ["gold.dim_vendor", "gold.dim_rate", "gold.payment_types", "gold.taxi_zones"]
    assert sorted(tuple(r) for r in wh.read("gold", "dim_rate").collect()) == sorted(rows)


def test_seed_columns_are_found_by_name(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="faregrid-seed-"), "zones.csv")
    # A made-up zone file with its bounds in another order and one more column.
    with open(path, "w", encoding="utf-8") as f:
        f.write("lon_max,lon_min,lat_max,lat_min,note,zone_name,location_id\n-73.5,-74.5,41,40.5,x,North,1\n")
    assert [tuple(r) for r in read_seed_csv(spark, path, "zone_lookup").collect()] == [(1, "North", 40.5, 41.0, -74.5, -73.5)]

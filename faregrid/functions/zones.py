"""Pickup-zone assignment on an uneven 3 by 3 grid."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickup zone boxes: (location_id, lat_min, lat_max, lon_min, lon_max).
# Neighbouring boxes share edges; bounds are inclusive and the first box in
# this order wins, so a shared edge goes to the southern / western box.
ZONE_BOXES: list[tuple[int, float, float, float, float]] = [
    (1, 40.50, 40.65, -74.30, -74.00),
    (2, 40.50, 40.65, -74.00, -73.85),
    (3, 40.50, 40.65, -73.85, -73.70),
    (4, 40.65, 40.75, -74.30, -74.00),
    (5, 40.65, 40.75, -74.00, -73.85),
    (6, 40.65, 40.75, -73.85, -73.70),
    (7, 40.75, 40.90, -74.30, -74.00),
    (8, 40.75, 40.90, -74.00, -73.85),
    (9, 40.75, 40.90, -73.85, -73.70),
]
NO_ZONE = 0


def zone_assignment(
    lat: Column | str,
    lon: Column | str,
    boxes: list[tuple[int, float, float, float, float]] | None = None,
) -> Column:
    """Zone id of a point: the first box (in the given order) that holds it, else 0.

    Compared on the raw doubles; a NULL coordinate matches no box.
    """
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    expr = None
    for zone_id, lat_min, lat_max, lon_min, lon_max in boxes or ZONE_BOXES:
        cond = lat.between(F.lit(lat_min), F.lit(lat_max)) & lon.between(F.lit(lon_min), F.lit(lon_max))
        expr = F.when(cond, F.lit(zone_id)) if expr is None else expr.when(cond, F.lit(zone_id))
    return expr.otherwise(F.lit(NO_ZONE)).cast("int")

"""Independent SQL statements of what the trip jobs return, for checking them.

Written for DuckDB over views named like the input tables (``taxi_trips``,
``vendor_lookup``, ``rate_lookup``, ``payment_lookup``, ``zone_lookup``).
They state each result directly - rules, exact decimals, integer rounding -
without sharing code with the Spark jobs, so a test can compare the two.

Exactness notes: doubles become decimals by printing 25 exact digits and
rounding that decimal (half away from zero); means are computed in integer
units and rounded half away from zero to cents.
"""

from __future__ import annotations


def _exact(x: str, precision: int, scale: int) -> str:
    return (
        f"CASE WHEN isnan({x}) THEN NULL ELSE CAST(round(CAST(printf('%.25f', {x}) AS DECIMAL(38,25)), {scale}) "
        f"AS DECIMAL({precision},{scale})) END"
    )


def _mean(col: str, scale: int) -> str:
    units = f"CAST(sum({col}) * {10**scale} AS HUGEINT)"
    step = 10 ** (scale - 2)
    return (
        f"CAST(CASE WHEN count({col}) = 0 THEN NULL ELSE CAST(sign({units}) * ((2 * abs({units}) + count({col}) * {step}) "
        f"// (2 * count({col}) * {step})) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) END AS DECIMAL(38,2))"
    )


_MICROS = "(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime))"
DURATION_MINUTES_EXPR = (
    f"CAST(CAST(sign({_MICROS}) * ((2 * abs({_MICROS}) + 600000) // 1200000) AS DECIMAL(18,0)) "
    f"* CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(12,2))"
)
_WHOLE = "(floor(epoch_us({c}) / 1000000))"
DURATION_WHOLE_SECONDS_EXPR = (
    f"round(CAST({_WHOLE.format(c='tpep_dropoff_datetime')} - {_WHOLE.format(c='tpep_pickup_datetime')} AS DOUBLE) / 60.0, 2)"
)
# Bands start at these hours; a missing hour counts as night.
TIME_OF_DAY_EXPR = (
    "coalesce(['night', 'morning', 'afternoon', 'evening', 'night']"
    "[1 + len(list_filter([6, 12, 18, 22], lambda h: hour(tpep_pickup_datetime) >= h))], 'night')"
)
# Zones are numbered by row, then column, of a grid with these cuts; a point on a cut is in the lower one.
_ROW = "len(list_filter([40.65, 40.75], lambda cut: pickup_latitude > cut))"
_COLUMN = "len(list_filter([-74.00, -73.85], lambda cut: pickup_longitude > cut))"
ZONE_EXPR = (
    f"if(pickup_latitude >= 40.50 AND pickup_latitude <= 40.90 AND pickup_longitude >= -74.30 AND pickup_longitude <= -73.70, "
    f"1 + 3 * {_ROW} + {_COLUMN}, 0)"
)
MONTH_START_EXPR = "CAST(date_trunc('month', CAST(tpep_pickup_datetime AS DATE)) AS TIMESTAMP)"

# The eight validity rules as SQL conditions (a NULL makes the condition NULL).
RULE_EXPRS = {
    "passenger_count": "passenger_count > 0",
    "trip_distance": "trip_distance > 0",
    "total_amount": "total_amount > 0",
    "rate_code": "RateCodeID <> 99",
    "payment_type": "payment_type IN (1, 2, 3, 4)",
    "chronology": "tpep_dropoff_datetime > tpep_pickup_datetime",
    "latitude": "pickup_latitude BETWEEN 40.5 AND 40.9",
    "longitude": "pickup_longitude BETWEEN -74.3 AND -73.7",
}
VALID_TRIP_CONDITION = " AND ".join(f"({c})" for c in RULE_EXPRS.values())

EXACT_PROJECTION_SQL = f"""SELECT
    CAST(VendorID AS INTEGER) AS vendorid,
    CAST(RateCodeID AS INTEGER) AS ratecodeid,
    tpep_pickup_datetime,
    tpep_dropoff_datetime,
    CAST(passenger_count AS INTEGER) AS passenger_count,
    {_exact('trip_distance', 18, 6)} AS trip_distance,
    {_exact('total_amount', 18, 6)} AS total_amount,
    {_exact('tip_amount', 18, 6)} AS tip_amount,
    CAST(payment_type AS INTEGER) AS payment_type,
    {_exact('pickup_longitude', 16, 13)} AS pickup_longitude,
    {_exact('pickup_latitude', 16, 13)} AS pickup_latitude
FROM taxi_trips"""

CANONICAL_TRIPS_SQL = f"""SELECT
    CAST(VendorID AS INTEGER) AS vendorid,
    CAST(RateCodeID AS INTEGER) AS ratecodeid,
    tpep_pickup_datetime,
    tpep_dropoff_datetime,
    CAST(passenger_count AS INTEGER) AS passenger_count,
    {_exact('trip_distance', 18, 6)} AS trip_distance,
    {_exact('total_amount', 18, 6)} AS total_amount,
    {_exact('tip_amount', 18, 6)} AS tip_amount,
    CAST(payment_type AS INTEGER) AS payment_type,
    {_exact('pickup_longitude', 16, 13)} AS pickup_longitude,
    {_exact('pickup_latitude', 16, 13)} AS pickup_latitude,
    {DURATION_MINUTES_EXPR} AS trip_duration_minutes,
    {TIME_OF_DAY_EXPR} AS time_of_day,
    {ZONE_EXPR} AS pickup_location_id
FROM taxi_trips
WHERE {VALID_TRIP_CONDITION}"""

RAW_COLUMN_LIST = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pickup_longitude, "
    "pickup_latitude, RateCodeID, store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type, "
    "fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount"
)

RAW_TRIPS_SQL = f"SELECT {RAW_COLUMN_LIST} FROM taxi_trips"


def raw_rows_passing(*rules: str) -> str:
    cond = " AND ".join(f"({RULE_EXPRS[r]})" for r in rules)
    return f"SELECT {RAW_COLUMN_LIST} FROM taxi_trips WHERE {cond}"


POSITIVE_TRIPS_SQL = raw_rows_passing("passenger_count", "trip_distance", "total_amount")
KNOWN_RATE_TRIPS_SQL = raw_rows_passing("rate_code")
KNOWN_PAYMENT_TRIPS_SQL = raw_rows_passing("payment_type")
CHRONOLOGICAL_TRIPS_SQL = raw_rows_passing("chronology")
CITY_BOX_TRIPS_SQL = raw_rows_passing("latitude", "longitude")
VALID_RAW_TRIPS_SQL = raw_rows_passing(*RULE_EXPRS)

DURATION_MINUTES_SQL = (
    f"SELECT tpep_pickup_datetime, tpep_dropoff_datetime, {DURATION_MINUTES_EXPR} AS trip_duration_minutes FROM taxi_trips"
)
DURATION_WHOLE_SECONDS_SQL = (
    f"SELECT tpep_pickup_datetime, tpep_dropoff_datetime, {DURATION_WHOLE_SECONDS_EXPR} AS trip_duration_minutes "
    "FROM taxi_trips"
)
PICKUP_HOUR_SQL = "SELECT tpep_pickup_datetime, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour FROM taxi_trips"
TIME_OF_DAY_SQL = f"SELECT tpep_pickup_datetime, {TIME_OF_DAY_EXPR} AS time_of_day FROM taxi_trips"
ZONE_ASSIGNMENT_SQL = f"SELECT pickup_latitude, pickup_longitude, CAST({ZONE_EXPR} AS INTEGER) AS pickup_location_id FROM taxi_trips"
MONTH_START_SQL = f"SELECT tpep_pickup_datetime, {MONTH_START_EXPR} AS ride_month FROM taxi_trips"
LOCATION_DIMENSION_SQL = "SELECT location_id, zone_name, lat_min, lat_max, lon_min, lon_max FROM zone_lookup"

_FACT = f"WITH fact AS ({CANONICAL_TRIPS_SQL})\n"
_FACT_COLS = (
    "t.vendorid, t.ratecodeid, t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.passenger_count, t.trip_distance, "
    "t.total_amount, t.tip_amount, t.payment_type, t.pickup_longitude, t.pickup_latitude, t.trip_duration_minutes, "
    "t.time_of_day, t.pickup_location_id"
)

TRIPS_WITH_VENDOR_SQL = _FACT + f"SELECT {_FACT_COLS}, v.vendor_name FROM fact t LEFT JOIN vendor_lookup v ON t.vendorid = v.vendor_id"
TRIPS_WITH_VENDOR_RATE_SQL = _FACT + (
    f"SELECT {_FACT_COLS}, v.vendor_name, r.rate_description FROM fact t "
    "LEFT JOIN vendor_lookup v ON t.vendorid = v.vendor_id LEFT JOIN rate_lookup r ON t.ratecodeid = r.rate_id"
)
TRIPS_WITH_PAYMENT_SQL = _FACT + (
    f"SELECT {_FACT_COLS}, p.payment_method FROM fact t LEFT JOIN payment_lookup p ON t.payment_type = p.payment_type_id"
)
TRIPS_WITH_LOCATION_SQL = _FACT + (
    f"SELECT {_FACT_COLS}, l.location_id, l.zone_name, l.lat_min, l.lat_max, l.lon_min, l.lon_max FROM fact t "
    "LEFT JOIN zone_lookup l ON t.pickup_location_id = l.location_id"
)
WIDE_TRIPS_SQL = _FACT + (
    f"SELECT {_FACT_COLS}, v.vendor_name, r.rate_description, p.payment_method, l.zone_name FROM fact t "
    "LEFT JOIN vendor_lookup v ON t.vendorid = v.vendor_id LEFT JOIN rate_lookup r ON t.ratecodeid = r.rate_id "
    "LEFT JOIN payment_lookup p ON t.payment_type = p.payment_type_id "
    "LEFT JOIN zone_lookup l ON t.pickup_location_id = l.location_id"
)

TRIPS_PER_CODE_PAIR_SQL = _FACT + "SELECT vendorid, ratecodeid, count(*) AS trip_count FROM fact GROUP BY 1, 2"
ZONE_MEANS_SQL = _FACT + f"""SELECT pickup_location_id, count(*) AS trip_count,
    {_mean('trip_duration_minutes', 2)} AS avg_trip_duration_minutes,
    {_mean('total_amount', 6)} AS avg_total_amount,
    {_mean('trip_distance', 6)} AS avg_trip_distance,
    {_mean('tip_amount', 6)} AS avg_tip_amount
FROM fact GROUP BY pickup_location_id"""
REVENUE_PER_PAYMENT_CODE_SQL = _FACT + """SELECT payment_type, count(*) AS trip_count,
    CAST(round(sum(total_amount), 2) AS DECIMAL(38,2)) AS total_revenue
FROM fact GROUP BY payment_type"""

_KEYS = {
    "vendor_lookup": "vendor_id = vendorid",
    "rate_lookup": "rate_id = ratecodeid",
    "payment_lookup": "payment_type_id = payment_type",
    "zone_lookup": "location_id = pickup_location_id",
}


def _mart(labels: str, lookups: list[str], count: str, means: dict[str, int], more: str = "", order: str = "") -> str:
    """Trips grouped by labels from lookups: a count, exact means of columns (with their scales) and more."""
    tables = "".join(f" LEFT JOIN {name} ON {_KEYS[name]}" for name in lookups)
    columns = [labels, f"count(*) AS {count}", *(f"{_mean(c, scale)} AS avg_{c}" for c, scale in means.items()), *filter(None, [more])]
    return f"{_FACT} SELECT {', '.join(columns)} FROM fact{tables} GROUP BY ALL ORDER BY {order}"


MONTHLY_SUMMARY_SQL = _mart(
    f"{MONTH_START_EXPR} AS ride_month, vendor_name, rate_description", ["vendor_lookup", "rate_lookup"],
    "ride_count", {"trip_duration_minutes": 2, "total_amount": 6, "trip_distance": 6}, order="ride_month",
)
PAYMENT_BREAKDOWN_SQL = _mart(
    "payment_method", ["payment_lookup"], "trip_count", {"total_amount": 6, "tip_amount": 6},
    "CAST(round(sum(total_amount), 2) AS DECIMAL(38,2)) AS total_revenue", "trip_count DESC",
)
TOP_ZONES_SQL = _mart(
    "location_id, zone_name, lat_min, lat_max, lon_min, lon_max", ["zone_lookup"], "pickup_count",
    {"total_amount": 6, "trip_distance": 6}, order="pickup_count DESC, location_id NULLS LAST LIMIT 5",
)

RAW_NULL_COUNTS_SQL = "UNPIVOT (SELECT " + ", ".join(
    f"count(*) - count({c}) AS {c}" for c in RAW_COLUMN_LIST.split(", ")
) + " FROM taxi_trips) ON COLUMNS(*) INTO NAME column_name VALUE failures"

LOOKUP_DUPLICATES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"(SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)) AS failures"
    for t, cols in [
        ("vendor_lookup", ["vendor_id", "vendor_name"]),
        ("rate_lookup", ["rate_id", "rate_description"]),
        ("payment_lookup", ["payment_type_id", "payment_method"]),
        ("zone_lookup", ["location_id", "zone_name"]),
    ]
    for c in cols
)

UNACCEPTED_CODES_SQL = """SELECT 'VendorID' AS column_name, VendorID AS value, count(*) AS row_count
FROM taxi_trips WHERE VendorID IS NOT NULL AND VendorID NOT IN (1, 2) GROUP BY VendorID
UNION ALL
SELECT 'payment_type', payment_type, count(*)
FROM taxi_trips WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4) GROUP BY payment_type"""

ORPHAN_CODES_SQL = _FACT + """SELECT 'taxi_trips.VendorID' AS child, 'vendor_lookup.vendor_id' AS parent,
    (SELECT count(*) FROM taxi_trips c WHERE c.VendorID IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM vendor_lookup p WHERE p.vendor_id = c.VendorID)) AS failures
UNION ALL
SELECT 'taxi_trips.RateCodeID', 'rate_lookup.rate_id',
    (SELECT count(*) FROM taxi_trips c WHERE c.RateCodeID IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM rate_lookup p WHERE p.rate_id = c.RateCodeID))
UNION ALL
SELECT 'taxi_trips.payment_type', 'payment_lookup.payment_type_id',
    (SELECT count(*) FROM taxi_trips c WHERE c.payment_type IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM payment_lookup p WHERE p.payment_type_id = c.payment_type))
UNION ALL
SELECT 'stg_trips.pickup_location_id', 'zone_lookup.location_id',
    (SELECT count(*) FROM fact c WHERE c.pickup_location_id IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM zone_lookup p WHERE p.location_id = c.pickup_location_id))"""

_FAILED = "list_filter([" + ", ".join(
    f"CASE WHEN coalesce({cond}, false) THEN NULL ELSE '{name}' END" for name, cond in RULE_EXPRS.items()
) + "], lambda x: x IS NOT NULL)"
REJECTED_TRIPS_SQL = f"SELECT {RAW_COLUMN_LIST}, {_FAILED} AS failed_rules FROM taxi_trips WHERE NOT coalesce({VALID_TRIP_CONDITION}, false)"

RULE_FAILURE_COUNTS_SQL = "WITH f AS (SELECT " + ", ".join(
    f"NOT coalesce({cond}, false) AS {name}" for name, cond in RULE_EXPRS.items()
) + " FROM taxi_trips), n AS (SELECT *, (" + " + ".join(
    f"CAST({name} AS INTEGER)" for name in RULE_EXPRS
) + ") AS k FROM f)\n" + " UNION ALL ".join(
    f"SELECT '{name}' AS rule, count(*) FILTER (WHERE {name}) AS failed_rows, "
    f"count(*) FILTER (WHERE {name} AND k = 1) AS only_rule_rows FROM n"
    for name in RULE_EXPRS
)

REPEATED_RAW_ROWS_SQL = (
    f"SELECT {RAW_COLUMN_LIST}, count(*) AS copies FROM taxi_trips GROUP BY ALL HAVING count(*) > 1"
)

_FLOAT_RULES = " AND ".join(f"coalesce({c}, false)" for n, c in RULE_EXPRS.items() if n != "payment_type")
CLEANER_AGREEMENT_SQL = f"""WITH j AS (
    SELECT coalesce({VALID_TRIP_CONDITION}, false) AS kept_exact,
           ({_FLOAT_RULES}) AS kept_float,
           {DURATION_MINUTES_EXPR} AS d_exact,
           {DURATION_WHOLE_SECONDS_EXPR} AS d_float
    FROM taxi_trips)
SELECT kept_exact, kept_float,
       CASE WHEN kept_exact AND kept_float THEN CAST(d_exact AS DOUBLE) = d_float END AS same_duration,
       count(*) AS row_count
FROM j GROUP BY 1, 2, 3"""

# Every start of a trip or day against all trips under way then.
FLEET_LOAD_SQL = _FACT + """, moments AS (
    SELECT vendorid, tpep_pickup_datetime AS t FROM fact
    UNION
    SELECT vendorid, unnest(generate_series(date_trunc('day', tpep_pickup_datetime) + INTERVAL 1 DAY, tpep_dropoff_datetime, INTERVAL 1 DAY)) FROM fact),
loads AS (
    SELECT m.vendorid, m.t, count(*) AS n FROM moments m JOIN fact f ON f.vendorid IS NOT DISTINCT FROM m.vendorid
        AND f.tpep_pickup_datetime <= m.t AND f.tpep_dropoff_datetime > m.t GROUP BY ALL)
SELECT vendorid, CAST(t AS DATE) AS service_day, n AS peak_trips, t AS peak_start FROM loads
QUALIFY row_number() OVER (PARTITION BY vendorid, CAST(t AS DATE) ORDER BY n DESC, t) = 1"""

_ROUTES = CANONICAL_TRIPS_SQL.replace("\nFROM", f",\n    {ZONE_EXPR.replace('pickup_', 'dropoff_')} AS dropoff_location_id\nFROM")
_MEASURES = ["trip_distance", "trip_duration_minutes", "total_amount"]
_QUARTILES = ", ".join(
    f"""{m}_q AS (SELECT p, d, min(v) FILTER (share >= 0.25) AS low, min(v) FILTER (share >= 0.75) AS high FROM (
    SELECT pickup_location_id AS p, dropoff_location_id AS d, {m} AS v, cume_dist() OVER (PARTITION BY p, d ORDER BY {m}) AS share
    FROM routes WHERE {m} IS NOT NULL) GROUP BY p, d)"""
    for m in _MEASURES
)
_OUTLYING = "list_filter([" + ", ".join(
    f"(SELECT CASE WHEN r.{m} > 4 * high - 3 * low OR r.{m} < 4 * low - 3 * high THEN '{m}' END "
    f"FROM {m}_q WHERE p = r.pickup_location_id AND d = r.dropoff_location_id)"
    for m in _MEASURES
) + "], lambda x: x IS NOT NULL)"
OUTLIER_TRIPS_SQL = f"""WITH routes AS ({_ROUTES}), {_QUARTILES}, judged AS (SELECT r.*, {_OUTLYING} AS outlier_measures FROM routes r)
SELECT * FROM judged WHERE len(outlier_measures) > 0"""

"""DuckDB statements of what the jobs return, over the raw tables registered as views under their names.

They restate each result independently of Spark (no shared code), and the
tests compare the jobs with them. Trip times follow the same acceptance rule
as the jobs: a real year-month-day date with an optional real clock time.
"""

from __future__ import annotations

# Trip time text: groups are year, month, day, hour, minute, second, fraction digits.
_TIME_RE = r"^\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.(\d+))?)?)?\s*$"


def _wallclock(x: str) -> str:
    y, m, d, h, mi, s, f = (f"regexp_extract({x}, '{_TIME_RE}', {i})" for i in range(1, 8))

    def num(part: str) -> str:
        return f"coalesce(try_cast(nullif({part}, '') AS INTEGER), 0)"

    micros = f"coalesce(try_cast(rpad(left(nullif({f}, ''), 6), 6, '0') AS BIGINT), 0)"
    day = f"try_cast(printf('%04d-%02d-%02d', try_cast({y} AS INTEGER), try_cast({m} AS INTEGER), try_cast({d} AS INTEGER)) AS DATE)"
    return (
        f"(CASE WHEN regexp_full_match(coalesce({x}, ''), '{_TIME_RE}') AND {day} IS NOT NULL "
        f"AND {num(h)} < 24 AND {num(mi)} < 60 AND {num(s)} < 60 "
        f"THEN CAST({day} AS TIMESTAMP) + to_hours({num(h)}) + to_minutes({num(mi)}) "
        f"+ to_seconds({num(s)}) + to_microseconds({micros}) END)"
    )


SILVER_TRIPS = f"""
SELECT *, CAST(pickup_time AS DATE) AS trip_date,
       CAST(month(pickup_time) AS INTEGER) AS pickup_month,
       CAST(year(pickup_time) AS INTEGER) AS pickup_year
FROM (SELECT *, {_wallclock('tpep_pickup_datetime')} AS pickup_time,
                {_wallclock('tpep_dropoff_datetime')} AS dropoff_time
      FROM trip_records)
"""

_SILVER_COLUMNS = (
    "source_file, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, "
    "PULocationID, DOLocationID, payment_type, fare_amount, tip_amount, tolls_amount, total_amount, "
    "store_and_fwd_flag, pickup_time, dropoff_time, trip_date, pickup_month, pickup_year"
)
_TRIP_IDENTITY = _SILVER_COLUMNS.replace("source_file, ", "")


def _daily(source: str) -> str:
    return f"""
SELECT trip_date, count(*) AS total_trips, avg(total_amount) AS avg_fare,
       max(total_amount) AS max_fare, sum(total_amount) AS total_revenue
FROM ({source}) GROUP BY trip_date"""


def _dedupe(source: str) -> str:
    return f"""
SELECT min(source_file) AS source_file, {_TRIP_IDENTITY}
FROM ({source}) GROUP BY {_TRIP_IDENTITY}"""


DAILY_STATS = _daily(SILVER_TRIPS)

GOLD_TOP_DAYS = f"SELECT * FROM ({DAILY_STATS}) ORDER BY trip_date NULLS FIRST LIMIT 20"

DEDUPLICATED_TRIPS = _dedupe(SILVER_TRIPS)

DEDUPLICATED_DAILY_STATS = _daily(DEDUPLICATED_TRIPS)

MARCH_2024_DAILY_STATS = _daily(f"SELECT * FROM ({SILVER_TRIPS}) WHERE pickup_year = 2024 AND pickup_month = 3")

TRIPS_WITH_TOTALS_FILLED = f"""
SELECT * REPLACE (coalesce(total_amount, (fare_amount + tip_amount) + tolls_amount) AS total_amount)
FROM ({SILVER_TRIPS})"""

TRIPS_WITHOUT_REFUNDS = f"SELECT * FROM ({SILVER_TRIPS}) WHERE coalesce(total_amount >= 0, true)"

TRIPS_WITH_MARCH_2024_DEDUPLICATED = f"""
SELECT * FROM ({SILVER_TRIPS})
WHERE NOT coalesce(pickup_year = 2024 AND pickup_month = 3, false)
UNION ALL
SELECT {_SILVER_COLUMNS} FROM ({_dedupe(f"SELECT * FROM ({SILVER_TRIPS}) WHERE pickup_year = 2024 AND pickup_month = 3")})
"""

EXPORTED_TRIPS = f"""
SELECT strftime(pickup_time, '%Y-%m-%d %H:%M:%S') AS tpep_pickup_datetime,
       strftime(dropoff_time, '%Y-%m-%d %H:%M:%S') AS tpep_dropoff_datetime,
       passenger_count, trip_distance, PULocationID, DOLocationID, payment_type,
       fare_amount, tip_amount, tolls_amount, total_amount
FROM ({SILVER_TRIPS})"""

RECOMPUTED_TOTALS = """
SELECT source_file, fare_amount, tip_amount, tolls_amount, total_amount,
       (fare_amount + tip_amount) + tolls_amount AS computed_total
FROM trip_records"""

TRIP_TIME_REJECTS = f"""
SELECT source_file, tpep_pickup_datetime, tpep_dropoff_datetime,
       CASE WHEN bad_p AND bad_d THEN 'both' WHEN bad_p THEN 'pickup' ELSE 'dropoff' END AS bad_field
FROM (SELECT *, (tpep_pickup_datetime IS NOT NULL AND {_wallclock('tpep_pickup_datetime')} IS NULL) AS bad_p,
                (tpep_dropoff_datetime IS NOT NULL AND {_wallclock('tpep_dropoff_datetime')} IS NULL) AS bad_d
      FROM trip_records)
WHERE bad_p OR bad_d"""

OUT_OF_PERIOD_TRIPS = f"""
SELECT source_file, file_month, count(trip_date) AS trips,
       count(*) FILTER (WHERE strftime(trip_date, '%Y-%m') <> file_month) AS out_of_period,
       min(trip_date) FILTER (WHERE strftime(trip_date, '%Y-%m') <> file_month) AS first_out,
       max(trip_date) FILTER (WHERE strftime(trip_date, '%Y-%m') <> file_month) AS last_out
FROM (SELECT source_file, trip_date,
             regexp_extract(source_file, 'yellow_tripdata_(\\d{{4}}-\\d{{2}})', 1) AS file_month
      FROM ({SILVER_TRIPS}))
WHERE file_month <> ''
GROUP BY source_file, file_month"""

_MERGED_IDENTITY = """row(VendorID, pickup_time, dropoff_time, passenger_count + 0, trip_distance + 0, RatecodeID + 0,
    store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount + 0, extra + 0, mta_tax + 0, tip_amount + 0,
    tolls_amount + 0, improvement_surcharge + 0, total_amount + 0, congestion_surcharge + 0, airport_fee + 0)"""

MERGED_TRIPS = f"""
SELECT *, CAST(pickup_time AS DATE) AS trip_date,
       CAST(month(pickup_time) AS INTEGER) AS pickup_month,
       CAST(year(pickup_time) AS INTEGER) AS pickup_year
FROM (
  SELECT source_file, CAST(VendorID AS BIGINT) AS VendorID,
         {_wallclock('tpep_pickup_datetime')} AS pickup_time, {_wallclock('tpep_dropoff_datetime')} AS dropoff_time,
         CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance, CAST(NULL AS DOUBLE) AS RatecodeID,
         store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, CAST(NULL AS DOUBLE) AS extra,
         CAST(NULL AS DOUBLE) AS mta_tax, tip_amount, tolls_amount, CAST(NULL AS DOUBLE) AS improvement_surcharge,
         total_amount, CAST(NULL AS DOUBLE) AS congestion_surcharge, CAST(NULL AS DOUBLE) AS airport_fee
  FROM trip_records
  UNION ALL
  SELECT source_file, CAST(VendorID AS BIGINT), CAST(tpep_pickup_datetime AS TIMESTAMP),
         CAST(tpep_dropoff_datetime AS TIMESTAMP), passenger_count, trip_distance, RatecodeID,
         store_and_fwd_flag, CAST(PULocationID AS BIGINT), CAST(DOLocationID AS BIGINT), payment_type,
         fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
         congestion_surcharge, Airport_fee
  FROM trip_records_typed)"""

MERGED_DAILY_STATS = _daily(MERGED_TRIPS)

RESENT_FILE_PAIRS = f"""
WITH t AS (SELECT DISTINCT source_file, hash(t) AS trip FROM (SELECT source_file, {_MERGED_IDENTITY} AS t FROM ({MERGED_TRIPS}))),
     n AS (SELECT source_file, count(*) AS trips FROM t GROUP BY ALL)
SELECT a.source_file AS first_file, b.source_file AS second_file, count(*) AS shared_trips,
       any_value(x.trips) AS first_trips, any_value(y.trips) AS second_trips
FROM t a JOIN t b ON a.trip = b.trip AND a.source_file < b.source_file
JOIN n x ON x.source_file = a.source_file JOIN n y ON y.source_file = b.source_file
GROUP BY ALL"""

_CSV_TEXT = "CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END"


def _csv_width(text: str) -> str:
    balanced = f"CASE WHEN (length({text}) - length(replace({text}, '\"', ''))) % 2 = 1 THEN {text} || '\"' ELSE {text} END"
    outside = f"regexp_replace({balanced}, '\"[^\"]*\"', '', 'g')"
    return f"CAST(length({outside}) - length(replace({outside}, ',', '')) + 1 AS INTEGER)"


CSV_REJECTED_LINES = f"""
SELECT b.source_file, b.line_no, b.line, {_csv_width('b.text')} AS field_count, {_csv_width('h.text')} AS expected_count
FROM (SELECT *, {_CSV_TEXT} AS text FROM trip_csv_lines WHERE line_no > 1) b
JOIN (SELECT source_file, {_CSV_TEXT} AS text FROM trip_csv_lines WHERE line_no = 1) h USING (source_file)
WHERE NOT regexp_full_match(b.text, '\\s*') AND b.text <> h.text
  AND {_csv_width('b.text')} <> {_csv_width('h.text')}"""

_MANIFEST_PIECES = """
SELECT manifest_id, created_at, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS pos, unnest(parts) AS piece
FROM (SELECT manifest_id, created_at, string_split(body, chr(10)) AS parts FROM url_manifests)"""

MANIFEST_LINES = f"""
SELECT manifest_id, pos, line FROM (
  SELECT manifest_id, pos,
         CASE WHEN suffix(piece, chr(13)) THEN left(piece, length(piece) - 1) ELSE piece END AS line
  FROM ({_MANIFEST_PIECES}))
WHERE NOT regexp_full_match(line, '\\s*')"""

MANIFEST_URLS = f"SELECT manifest_id, pos, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS url FROM ({MANIFEST_LINES})"

_KEY = "'nyc-taxi/' || regexp_extract({0}, '[^/]*$', 0)"

LANDED_OBJECT_STATUS = f"""
WITH a AS (
  SELECT response_id, url, {_KEY.format('url')} AS object_key, requested_at, status_code, content, error,
         coalesce(status_code = 200 AND content IS NOT NULL, false) AS ok
  FROM http_responses),
firsts AS (
  SELECT object_key, arg_min(response_id, (requested_at, response_id)) AS first_id FROM a WHERE ok GROUP BY object_key)
SELECT a.response_id, a.url, a.object_key,
       CASE WHEN NOT a.ok THEN 'failed'
            WHEN a.object_key IN (SELECT object_key FROM lake_objects) THEN 'skipped'
            WHEN a.response_id = f.first_id THEN 'landed' ELSE 'skipped' END AS status,
       CASE WHEN a.ok AND a.object_key NOT IN (SELECT object_key FROM lake_objects) AND a.response_id = f.first_id
            THEN CAST(octet_length(a.content) AS BIGINT) END AS bytes,
       coalesce(a.error, CASE WHEN NOT a.ok THEN 'HTTP ' || CAST(a.status_code AS VARCHAR) END) AS error
FROM a LEFT JOIN firsts f USING (object_key)"""

PENDING_DOWNLOADS = f"""
WITH c AS (
  SELECT url, min(created_at) AS first_listed, count(DISTINCT manifest_id) AS manifests
  FROM (SELECT manifest_id, created_at,
               regexp_replace(CASE WHEN suffix(piece, chr(13)) THEN left(piece, length(piece) - 1) ELSE piece END,
                              '^\\s+|\\s+$', '', 'g') AS url
        FROM ({_MANIFEST_PIECES}))
  WHERE lower(url) LIKE 'http://%' OR lower(url) LIKE 'https://%'
  GROUP BY url)
SELECT c.url, {_KEY.format('c.url')} AS object_key, c.first_listed, c.manifests,
       (SELECT count(*) FROM http_responses r WHERE r.url = c.url) AS attempts
FROM c
WHERE {_KEY.format('c.url')} NOT IN (SELECT object_key FROM lake_objects)
  AND c.url NOT IN (SELECT url FROM http_responses WHERE status_code = 200 AND content IS NOT NULL)"""

LAKE_ASSET_INVENTORY = """
WITH t AS (SELECT source_file, count(*) AS n FROM trip_records GROUP BY source_file),
     y AS (SELECT source_file, count(*) AS n FROM trip_records_typed GROUP BY source_file),
     c AS (SELECT source_file, count(*) FILTER (WHERE line_no > 1) AS n,
                  string_split(max(CASE WHEN line_no = 1 THEN
                      CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END END), ',') AS cols,
                  bool_or(line_no = 1) AS has_header
           FROM trip_csv_lines GROUP BY source_file)
SELECT o.object_key AS asset,
       CASE WHEN lower(o.object_key) LIKE '%.parquet' THEN 'parquet' WHEN lower(o.object_key) LIKE '%.csv' THEN 'csv' END AS format,
       o.size_bytes AS bytes, o.last_modified AS modified,
       coalesce(t.n, y.n, c.n) AS rows,
       CASE WHEN t.n IS NOT NULL THEN ['VendorID', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count',
                 'trip_distance', 'PULocationID', 'DOLocationID', 'payment_type', 'fare_amount', 'tip_amount',
                 'tolls_amount', 'total_amount', 'store_and_fwd_flag']
            WHEN y.n IS NOT NULL THEN ['VendorID', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count',
                 'trip_distance', 'RatecodeID', 'store_and_fwd_flag', 'PULocationID', 'DOLocationID', 'payment_type',
                 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount', 'improvement_surcharge',
                 'total_amount', 'congestion_surcharge', 'Airport_fee']
            WHEN c.has_header THEN c.cols END AS columns
FROM lake_objects o
LEFT JOIN t ON t.source_file = o.object_key
LEFT JOIN y ON y.source_file = o.object_key
LEFT JOIN c ON c.source_file = o.object_key"""

ROUTED_EVENTS = """
SELECT * REPLACE (
         CASE WHEN coalesce(regexp_matches(container.image.name, 'postgres'), false) THEN
              CASE WHEN tags IS NULL THEN ['postgres_logs']
                   WHEN list_contains(tags, 'postgres_logs') THEN tags
                   ELSE list_append(tags, 'postgres_logs') END
              ELSE tags END AS tags),
       CASE WHEN metadata.beat IS NOT NULL AND metadata.version IS NOT NULL
            THEN metadata.beat || '-' || metadata.version ELSE '_unrouted' END AS "index"
FROM telemetry_events"""

METRICBEAT_EVENTS_MARCH_2024 = f"""
SELECT * FROM ({ROUTED_EVENTS})
WHERE "index" LIKE 'metricbeat-%'
  AND event_time >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2024-04-01 00:00:00+00'"""

INDEX_EVENT_COUNTS = f"""
SELECT "index", count(*) AS events, count(*) FILTER (WHERE list_contains(tags, 'postgres_logs')) AS tagged,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM ({ROUTED_EVENTS}) GROUP BY "index" """

_UTC_HOUR = "to_timestamp(floor(epoch(event_time) / 3600) * 3600)"

INDEX_TIME_HISTOGRAM = f"""
SELECT "index", {_UTC_HOUR} AS bucket_start, count(*) AS events
FROM ({ROUTED_EVENTS}) WHERE "index" LIKE 'metricbeat-%' GROUP BY ALL"""

CONTAINER_CPU_HOURLY = f"""
SELECT container.name AS container_name, {_UTC_HOUR} AS hour_start, count(*) AS samples,
       avg(docker.cpu.total.pct) AS avg_cpu_pct, max(docker.cpu.total.pct) AS max_cpu_pct
FROM ({ROUTED_EVENTS}) WHERE "index" LIKE 'metricbeat-%' AND event.dataset = 'docker.cpu' GROUP BY ALL"""

POSTGRES_ERROR_LOGS = f"""
SELECT event_time, "index", container.name AS container_name, message
FROM ({ROUTED_EVENTS}) WHERE list_contains(tags, 'postgres_logs') AND contains(message, 'ERROR:')"""



def _last_sample(dataset: str, value: str) -> str:
    return f"""
LEFT JOIN LATERAL (
  SELECT s.event_time AS time, {value} AS value FROM routed s
  WHERE s."index" LIKE 'metricbeat-%' AND s.event.dataset = '{dataset}' AND {value} IS NOT NULL
    AND s.container.name = l.container_name AND s.event_time <= l.event_time
  ORDER BY s.event_time DESC, {value} DESC LIMIT 1)"""


ERROR_LOG_METRICS = f"""
WITH routed AS ({ROUTED_EVENTS}), l AS ({POSTGRES_ERROR_LOGS})
SELECT l.*, c.value AS cpu_pct, c.time AS cpu_time, m.value AS memory_bytes, m.time AS memory_time
FROM l {_last_sample('docker.cpu', 's.docker.cpu.total.pct')} c ON true
{_last_sample('docker.memory', 's.docker.memory.usage.bytes')} m ON true"""

CONTAINER_SILENCES = f"""
WITH e AS (SELECT container.name AS container_name, event_time FROM ({ROUTED_EVENTS})
           WHERE "index" LIKE 'metricbeat-%' AND container.name IS NOT NULL),
     g AS (SELECT *, lag(event_time) OVER (PARTITION BY container_name ORDER BY event_time) AS previous FROM e),
     s AS (SELECT * FROM g WHERE previous < event_time
           QUALIFY row_number() OVER (PARTITION BY container_name ORDER BY event_time - previous DESC, previous) = 1),
     seen AS (SELECT container_name, min(event_time) AS first_seen, max(event_time) AS last_seen FROM e GROUP BY ALL)
SELECT container_name, first_seen, last_seen, s.previous AS silent_from, s.event_time AS silent_until
FROM seen LEFT JOIN s USING (container_name)"""


def _profile(column: str) -> str:
    number = column in _NUMBER_COLUMNS
    time = column in ("pickup_time", "dropoff_time", "trip_date")
    low, high = f"min({column})", f"max({column})"
    return f"""
SELECT '{column}' AS "column", count(*) - count({column}) AS nulls, count(DISTINCT {column}) AS distinct_values,
       CAST({low if number else 'NULL'} AS DOUBLE) AS min_number, CAST({high if number else 'NULL'} AS DOUBLE) AS max_number,
       CAST({low if time else 'NULL'} AS TIMESTAMP) AS first_time, CAST({high if time else 'NULL'} AS TIMESTAMP) AS last_time
FROM silver"""


_NUMBER_COLUMNS = (
    "VendorID passenger_count trip_distance PULocationID DOLocationID payment_type fare_amount tip_amount "
    "tolls_amount total_amount pickup_month pickup_year"
).split()

SILVER_COLUMN_PROFILE = f"WITH silver AS ({SILVER_TRIPS})" + " UNION ALL ".join(
    _profile(column) for column in _SILVER_COLUMNS.split(", ")
)

LOG_PATTERNS = r"""
SELECT regexp_replace(regexp_replace(split_part(message, chr(10), 1), '\r\z', ''), '[0-9]+', '#', 'g') AS pattern,
       count(*) AS events, count(DISTINCT container.name) AS containers,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM telemetry_events WHERE message IS NOT NULL GROUP BY 1
"""

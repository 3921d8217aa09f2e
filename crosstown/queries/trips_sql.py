"""DuckDB SQL reference implementations of the trip queries, used to independently validate the Spark jobs.

Zone lookups use ray casting over all polygon edges, and sessionization uses a single window.
"""

_TIME_FIELDS = {"pickup_datetime": "pickup_ms", "dropoff_datetime": "dropoff_ms"}
_COORDINATE_FIELDS = {
    "pickup_longitude": "pickup_x",
    "pickup_latitude": "pickup_y",
    "dropoff_longitude": "dropoff_x",
    "dropoff_latitude": "dropoff_y",
}
_PARSE_TIME_TEMPLATE = """CASE WHEN coalesce({0}, '') = '' THEN 0
    WHEN strftime(try_strptime({0}, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = {0} AND {0} > '0001'
    THEN epoch_ms(try_strptime({0}, '%Y-%m-%d %H:%M:%S')) END AS {1}"""
_PARSE_COORDINATE_TEMPLATE = r"""CASE WHEN coalesce({0}, '') = '' THEN 0
    WHEN regexp_full_match({0}, ' *([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN) *')
    THEN try_cast(trim({0}) AS DOUBLE) END AS {1}"""
_TRIP_COLUMNS = (
    "trip_id, license, pickup_ms, dropoff_ms, pickup_x, pickup_y, dropoff_x, dropoff_y"
)

_TRIP_CTES = f"""
WITH typed AS (
    SELECT *, nullif(hack_license, '') AS license,
        {", ".join(_PARSE_TIME_TEMPLATE.format(*names) for names in _TIME_FIELDS.items())},
        {", ".join(_PARSE_COORDINATE_TEMPLATE.format(*names) for names in _COORDINATE_FIELDS.items())}
    FROM taxi_trips
), parsed AS (
    SELECT *, (dropoff_ms - pickup_ms) // 3600000 AS hours,
        0 NOT IN (pickup_x, pickup_y, dropoff_x, dropoff_y) AS located,
        CASE {" ".join(f"WHEN {parsed_col} IS NULL THEN '{raw_col}'" for raw_col, parsed_col in (_TIME_FIELDS | _COORDINATE_FIELDS).items())}
        END AS error
    FROM typed
), good AS (
    SELECT * FROM parsed WHERE error IS NULL
), clean AS (
    SELECT * FROM good WHERE hours BETWEEN 0 AND 3 AND located
), sessions AS (
    SELECT *, row_number() OVER shift AS seq,
        (lead(pickup_ms) OVER shift - dropoff_ms) // 1000 AS seconds,
        lead(dropoff_ms - pickup_ms) OVER shift AS duration_ms
    FROM clean WINDOW shift AS (PARTITION BY license ORDER BY pickup_ms, dropoff_ms, trip_id)
)"""

_ZONE_CTES = """
, documents AS (
    SELECT feature_pos, try_cast(feature_json AS JSON) AS feature FROM borough_features
), shapes AS (
    SELECT feature_pos, try_cast(feature->>'$.properties.boroughCode' AS INTEGER) AS code,
        feature->>'$.properties.borough' AS zone,
        CASE feature->>'$.geometry.type'
            WHEN 'Polygon' THEN [try_cast(feature->'$.geometry.coordinates' AS DOUBLE[][][])]
            WHEN 'MultiPolygon' THEN try_cast(feature->'$.geometry.coordinates' AS DOUBLE[][][][])
        END AS polygons
    FROM documents
    WHERE json_type(feature, '$.properties.boroughCode') IN ('BIGINT', 'UBIGINT')
        AND json_type(feature, '$.properties.borough') = 'VARCHAR'
), rings AS (
    SELECT feature_pos, code, zone, part, unnest(polygon) AS ring, generate_subscripts(polygon, 1) AS place
    FROM (SELECT *, unnest(polygons) AS polygon, generate_subscripts(polygons, 1) AS part FROM shapes)
), edges AS MATERIALIZED (
    SELECT * EXCLUDE (ring), ring[k][1] AS x1, ring[k][2] AS y1, ring[k + 1][1] AS x2, ring[k + 1][2] AS y2
    FROM (SELECT *, unnest(range(1, len(ring))) AS k FROM rings)
    WHERE feature_pos NOT IN (
        SELECT feature_pos FROM rings WHERE NOT coalesce(len(ring) >= 4 AND ring[1][:2] = ring[-1][:2], false)
    )
), zones AS (
    SELECT *, (row_number() OVER (ORDER BY code, area, feature_pos))::INTEGER AS priority_asc,
        (row_number() OVER (ORDER BY code, area DESC, feature_pos))::INTEGER AS priority_desc
    FROM (
        SELECT feature_pos, code, zone, sum(if(place = 1, size, -size)) AS area
        FROM (
            SELECT feature_pos, code, zone, part, place, abs(sum(x1 * y2 - x2 * y1)) / 2 AS size
            FROM edges GROUP BY ALL
        ) GROUP BY ALL
    )
), points AS (
    SELECT pickup_x AS x, pickup_y AS y FROM good UNION SELECT dropoff_x, dropoff_y FROM good
), rays AS (
    SELECT *, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS turn
    FROM points JOIN edges ON y >= least(y1, y2) AND y <= greatest(y1, y2)
    WHERE isfinite(x)
), holders AS (
    SELECT x, y, feature_pos FROM rays GROUP BY ALL
    HAVING count(*) FILTER ((y1 > y) != (y2 > y) AND (turn > 0) = (y2 > y1)) % 2 = 1
        AND NOT bool_or(turn = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
), places AS MATERIALIZED (
    SELECT x, y, coalesce(arg_min(zone, priority_asc), 'NA') AS zone,
        coalesce(arg_min(zone, priority_desc), 'NA') AS largest_zone
    FROM points LEFT JOIN holders USING (x, y) LEFT JOIN zones USING (feature_pos)
    GROUP BY x, y
)"""

# A WITH clause containing all the CTEs above, followed by reusable query fragments.
TRIP_AND_ZONE_CTES = _TRIP_CTES + _ZONE_CTES
DROPOFF_ZONE_JOIN = "JOIN places ON x = dropoff_x AND y = dropoff_y"
_PICKUP_DROPOFF_ZONE_JOINS = """JOIN places AS origin ON origin.x = pickup_x AND origin.y = pickup_y
    JOIN places AS goal ON goal.x = dropoff_x AND goal.y = dropoff_y"""
_STATS_TEMPLATE = "count(*) AS n, avg({0}) AS avg_s, stddev_samp({0}) AS stddev_s"

TRIP_TIMES = f"{_TRIP_CTES} SELECT trip_id, pickup_ms, dropoff_ms FROM typed"
TRIP_COORDINATES = (
    f"{_TRIP_CTES} SELECT trip_id, {', '.join(_COORDINATE_FIELDS.values())} FROM typed"
)
PARSE_TRIPS = f"{_TRIP_CTES} SELECT {_TRIP_COLUMNS} FROM good"
QUARANTINE_TRIPS = f"""{_TRIP_CTES}
SELECT trip_id, error, hack_license, {", ".join(_TIME_FIELDS | _COORDINATE_FIELDS)} FROM parsed WHERE error IS NOT NULL"""
PARSE_OUTCOME_COUNTS = (
    f"{_TRIP_CTES} SELECT error IS NULL AS ok, count(*) AS cnt FROM parsed GROUP BY ALL"
)
TRIP_OUTCOME_COUNTS = f"""{_TRIP_CTES}
SELECT 'parse_failed' AS outcome, count(error) AS cnt FROM parsed
UNION ALL SELECT 'bad_duration', count(*) FROM good WHERE hours NOT BETWEEN 0 AND 3
UNION ALL SELECT 'zero_coordinate', count(*) FROM good WHERE hours BETWEEN 0 AND 3 AND NOT located
UNION ALL SELECT 'clean', count(*) FROM clean"""
TRIP_HOURS = f"{_TRIP_CTES} SELECT {_TRIP_COLUMNS}, hours FROM good"
DURATION_HISTOGRAM = (
    f"{_TRIP_CTES} SELECT hours, count(*) AS cnt FROM good GROUP BY ALL"
)
FILTER_DURATION = (
    f"{_TRIP_CTES} SELECT {_TRIP_COLUMNS} FROM good WHERE hours BETWEEN 0 AND 3"
)
FILTER_ZERO_COORDS = f"{_TRIP_CTES} SELECT {_TRIP_COLUMNS} FROM good WHERE located"
CLEAN_TRIPS = f"{_TRIP_CTES} SELECT {_TRIP_COLUMNS}, hours FROM clean"
SQL_HOURS_FILTER = f"{_TRIP_CTES} SELECT trip_id, pickup_ms, dropoff_ms, hours FROM good WHERE hours BETWEEN 0 AND 3"
SESSIONIZE = (
    f"{_TRIP_CTES} SELECT license, seq, trip_id, pickup_ms, dropoff_ms FROM sessions"
)
NEXT_TRIP_HISTOGRAM = f"""{_TRIP_CTES}
SELECT floor(duration_ms / 3600000)::BIGINT AS hours, count(*) AS cnt
FROM sessions WHERE duration_ms IS NOT NULL GROUP BY 1"""
DRIVER_SHIFTS = f"""{_TRIP_CTES}, gaps AS (
    SELECT *, pickup_ms - max(dropoff_ms) OVER (
        PARTITION BY license ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap
    FROM sessions
), shifts AS (
    SELECT *, sum(coalesce(gap > 4 * 3600000, true)::INT) OVER (PARTITION BY license ORDER BY seq)::BIGINT AS shift
    FROM gaps
)
SELECT license, shift, min(pickup_ms) AS start_ms, max(dropoff_ms) AS end_ms, count(*) AS trips,
    sum(if(gap BETWEEN 0 AND 4 * 3600000, gap // 1000, 0))::BIGINT AS idle_s
FROM shifts GROUP BY license, shift"""
DRIVER_UTILIZATION = f"""{_TRIP_CTES}
SELECT license, count(*) AS trips, sum(greatest((dropoff_ms - pickup_ms) // 1000, 0))::BIGINT AS occupied_s,
    sum(if(seconds > 0, seconds, 0))::BIGINT AS waiting_s, count(*) FILTER (seconds < 0) AS overlapping,
    occupied_s / nullif(occupied_s + waiting_s, 0) AS utilization
FROM sessions GROUP BY license"""

ZONE_PRIORITY = f"{TRIP_AND_ZONE_CTES} SELECT * FROM zones"
ASSIGN_ZONE = f"""{TRIP_AND_ZONE_CTES}
SELECT trip_id, origin.zone AS pickup_zone, goal.zone AS dropoff_zone FROM good {_PICKUP_DROPOFF_ZONE_JOINS}"""
ZONE_COUNTS = f"""{TRIP_AND_ZONE_CTES}
SELECT zone, count(*) AS cnt_before, count(*) FILTER (located) AS cnt_after
FROM good {DROPOFF_ZONE_JOIN} WHERE hours BETWEEN 0 AND 3 GROUP BY ALL"""
ZONE_FLOW_MATRIX = f"""{TRIP_AND_ZONE_CTES}
SELECT origin.zone AS pickup_zone, goal.zone AS dropoff_zone, count(*) AS trips,
    avg((dropoff_ms - pickup_ms) / 1000) AS avg_s
FROM clean {_PICKUP_DROPOFF_ZONE_JOINS} GROUP BY ALL"""
TRIP_WAITS = f"""{TRIP_AND_ZONE_CTES}
SELECT license, seq, trip_id, zone, seconds FROM sessions {DROPOFF_ZONE_JOIN} WHERE seconds IS NOT NULL"""
NEXT_TRIP_DURATIONS = f"""{TRIP_AND_ZONE_CTES}
SELECT license, seq, trip_id, zone, duration_ms FROM sessions {DROPOFF_ZONE_JOIN} WHERE duration_ms IS NOT NULL"""
ZONE_WAIT_STATS = f"""{TRIP_AND_ZONE_CTES}
SELECT zone, {_STATS_TEMPLATE.format("seconds")} FROM sessions {DROPOFF_ZONE_JOIN} WHERE seconds > 0 GROUP BY ALL"""
ZONE_NEXT_TRIP_STATS = f"""{TRIP_AND_ZONE_CTES}
SELECT zone, {_STATS_TEMPLATE.format("duration_ms // 1000")}
FROM sessions {DROPOFF_ZONE_JOIN} WHERE duration_ms IS NOT NULL GROUP BY ALL"""
ZONE_HOURLY_WAITS = f"""{TRIP_AND_ZONE_CTES}
SELECT zone, hour(epoch_ms(dropoff_ms))::INTEGER AS hour, count(*) AS n, avg(seconds) AS avg_s,
    median(seconds) AS median_s
FROM sessions {DROPOFF_ZONE_JOIN} WHERE seconds > 0 GROUP BY ALL"""

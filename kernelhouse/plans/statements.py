"""DuckDB statements of what the queries return, used to test them.

Each constant is an independent formulation of one query over the stored tables registered as views under
their own names.  Rounded means and shares are written as integer arithmetic on exact sums, rounding half
away from zero, because DuckDB divides decimals in floating point.
"""

from __future__ import annotations


def rdiv(num: str, num_scale: int, den: str, scale: int, precision: int) -> str:
    """SQL for ``num / den`` rounded half away from zero to ``scale`` places, as DECIMAL(precision, scale).

    ``num`` is an exact decimal with ``num_scale`` places, ``den`` an integer expression.
    """
    n = f"CAST(({num}) * {10 ** num_scale} AS HUGEINT)"
    up = 10 ** max(0, scale - num_scale)
    down = 10 ** max(0, num_scale - scale)
    d = f"(CAST(NULLIF({den}, 0) AS HUGEINT) * {down})"
    units = f"(sign({n}) * ((2 * abs({n}) * {up} + {d}) // (2 * {d})))"
    if scale == 0:
        return f"CAST({units} AS DECIMAL({precision},0))"
    unit = f"CAST('1e-{scale}' AS DECIMAL({scale + 1},{scale}))"
    return f"CAST(CAST({units} AS DECIMAL(38,0)) * {unit} AS DECIMAL({precision},{scale}))"


def _energy_select(keys: str, group: str, source: str) -> str:
    return f"""
SELECT {keys},
  count(*) AS total_readings,
  count(*) FILTER (WHERE is_kernel_node) AS kernel_node_readings,
  CAST(sum(e) AS DECIMAL(20,4)) AS total_energy_nj,
  {rdiv('sum(e)', 4, 'count(e)', 8, 14)} AS avg_energy_per_reading_nj,
  max(e) AS peak_energy_nj,
  {rdiv('(count(*) - count(*) FILTER (WHERE is_kernel_node)) * 100', 0, 'count(*)', 2, 5)} AS estimated_energy_saving_pct
FROM {source}
GROUP BY {group}"""


_STAR = """(SELECT z.zone_name, c.date_key, c.year, c.month, c.month_name, c.full_date, r.is_kernel_node,
        r.energy_consumed_nj AS e
 FROM {readings} r
 JOIN sensor_nodes n ON n.node_id = r.node_id
 JOIN sensor_zones z ON z.zone_id = n.zone_id
 JOIN calendar_days c ON c.date_key = r.date_key) j"""

ENERGY_BY_ZONE_DAY = _energy_select(
    "zone_name, year, month_name, full_date AS reading_date", "zone_name, date_key, year, month_name, full_date",
    _STAR.format(readings="kernel_readings"))

ENERGY_BY_ZONE_DAY_GATED = _energy_select(
    "zone_name, year, month_name, full_date AS reading_date", "zone_name, date_key, year, month_name, full_date",
    _STAR.format(readings="(SELECT * FROM kernel_readings WHERE epsilon_bound <= 0.02)"))

ENERGY_BY_ZONE_MONTH = _energy_select(
    "zone_name, year, month, month_name", "zone_name, year, month, month_name", _STAR.format(readings="kernel_readings"))

ENERGY_BY_ZONE_ISO_WEEK = _energy_select(
    "zone_name, CAST(isoyear(full_date) AS INTEGER) AS iso_year, CAST(week(full_date) AS INTEGER) AS iso_week, "
    "CAST(date_trunc('week', full_date) AS DATE) AS week_start",
    "zone_name, isoyear(full_date), week(full_date), date_trunc('week', full_date)",
    _STAR.format(readings="kernel_readings"))

_HOURLY = f"""
WITH h AS (
  SELECT z.zone_id, z.zone_name, date_trunc('hour', r.reading_time) AS hour_bucket,
         sum(r.temperature_c) AS t_sum, count(*) AS readings,
         sum(r.humidity_pct) AS h_sum, count(r.humidity_pct) AS h_n
  FROM kernel_readings r
  JOIN sensor_nodes n ON n.node_id = r.node_id
  JOIN sensor_zones z ON z.zone_id = n.zone_id
  WHERE r.temperature_c IS NOT NULL
  GROUP BY z.zone_id, z.zone_name, date_trunc('hour', r.reading_time)
), m AS (
  SELECT *, {rdiv('t_sum', 2, 'readings', 6, 38)} AS m6 FROM h
)
SELECT zone_id, zone_name, CAST(hour_bucket AS TIMESTAMP) AS hour_bucket,
  {rdiv('t_sum', 2, 'readings', 2, 10)} AS hourly_avg_temp_c,
  {rdiv('h_sum', 2, 'h_n', 2, 9)} AS hourly_avg_humidity_pct,
  {rdiv('sum(m6) OVER w', 6, 'count(m6) OVER w', 2, 10)} AS rolling_avg_3h_c,
  readings
FROM m
WINDOW w AS (PARTITION BY zone_id ORDER BY hour_bucket {{frame}})
"""

HOURLY_TREND_ROWS = _HOURLY.format(frame="ROWS BETWEEN 2 PRECEDING AND CURRENT ROW")
HOURLY_TREND_CLOCK_HOURS = _HOURLY.format(frame="RANGE BETWEEN INTERVAL 2 HOURS PRECEDING AND CURRENT ROW")

EPSILON_QUALITY_BY_NODE = f"""
WITH ranked AS (
  SELECT node_id, epsilon_bound AS x,
         row_number() OVER (PARTITION BY node_id ORDER BY epsilon_bound) - 1 AS i,
         count(*) OVER (PARTITION BY node_id) AS n
  FROM kernel_readings
), pos AS (
  SELECT node_id, CAST(n - 1 AS DECIMAL(20,0)) * CAST(0.95 AS DECIMAL(3,2)) AS r, i, x FROM ranked
), p AS (
  SELECT node_id, max(r) AS r,
         max(x) FILTER (WHERE i = CAST(floor(r) AS BIGINT)) AS x_lo,
         max(x) FILTER (WHERE i = CAST(ceil(r) AS BIGINT)) AS x_hi
  FROM pos GROUP BY node_id
), s AS (
  SELECT node_id, count(*) AS total_readings, sum(epsilon_bound) AS e_sum,
         min(epsilon_bound) AS min_epsilon, max(epsilon_bound) AS max_epsilon,
         count(*) FILTER (WHERE epsilon_bound > 0.02) AS violation_count
  FROM kernel_readings GROUP BY node_id
)
SELECT s.node_id, n.node_code, z.zone_name, s.total_readings,
  {rdiv('s.e_sum', 5, 's.total_readings', 5, 7)} AS avg_epsilon,
  s.min_epsilon, s.max_epsilon, s.violation_count,
  {rdiv('s.violation_count * 100', 0, 's.total_readings', 1, 4)} AS violation_pct,
  CAST(round(p.x_lo + (p.r - floor(p.r)) * (p.x_hi - p.x_lo), 5) AS DECIMAL(7,5)) AS p95_epsilon
FROM s
LEFT JOIN p ON p.node_id = s.node_id
JOIN sensor_nodes n ON n.node_id = s.node_id
JOIN sensor_zones z ON z.zone_id = n.zone_id
"""

NODES_OVER_FIVE_PCT_VIOLATIONS = f"SELECT * FROM ({EPSILON_QUALITY_BY_NODE}) q WHERE violation_pct > 5.0"

_BATTERY = """
WITH latest AS (
  SELECT node_id, battery_level_pct AS level, reading_time AS last_seen,
         row_number() OVER (PARTITION BY node_id ORDER BY reading_time DESC, reading_id DESC) AS rn
  FROM kernel_readings WHERE battery_level_pct IS NOT NULL
), e AS (
  SELECT node_id, sum(energy_consumed_nj) AS e_sum, count(energy_consumed_nj) AS e_n
  FROM kernel_readings GROUP BY node_id HAVING count(energy_consumed_nj) > 0
)
SELECT l.node_id, n.node_code, z.zone_name,
  CAST(round(l.level, 1) AS DECIMAL(4,1)) AS current_battery_pct,
  n.battery_capacity_mah,
  {avg} AS avg_energy_per_round_nj,
  CAST({rounds} AS BIGINT) AS estimated_rounds_left,
  CASE WHEN l.level < 20 THEN 'CRITICAL' WHEN l.level < 40 THEN 'WARNING' ELSE 'OK' END AS battery_status,
  l.last_seen
FROM latest l
JOIN e ON e.node_id = l.node_id
JOIN sensor_nodes n ON n.node_id = l.node_id
JOIN sensor_zones z ON z.zone_id = n.zone_id
WHERE l.rn = 1
"""


def _battery(nj_per_mah: int) -> str:
    # (cap * C * level / 100) / (e_sum / e_n); with level in 1e-2 units and e_sum in 1e-4 units the powers
    # of ten cancel, leaving cap * C * level_units * e_n / e_sum_units.
    rounds = rdiv(f"CAST(n.battery_capacity_mah AS HUGEINT) * {nj_per_mah} * CAST(l.level * 100 AS HUGEINT) * e.e_n", 0,
                  "CAST(e.e_sum * 10000 AS HUGEINT)", 0, 38)
    return _BATTERY.format(avg=rdiv("e.e_sum", 4, "e.e_n", 2, 12), rounds=rounds)


BATTERY_FORECAST_BY_NODE = _battery(11_880_000)
BATTERY_FORECAST_CORRECTED_BY_NODE = _battery(11_880_000_000)
BATTERY_BELOW_FORTY_PCT = f"SELECT * FROM ({BATTERY_FORECAST_BY_NODE}) q WHERE battery_status <> 'OK'"

ZONE_DASHBOARD_BY_ZONE = f"""
WITH m AS (
  SELECT n.zone_id, count(*) AS total_readings,
         count(*) FILTER (WHERE r.is_kernel_node) AS kernel_readings,
         sum(r.energy_consumed_nj) AS e_sum,
         sum(r.temperature_c) AS t_sum, count(r.temperature_c) AS t_n,
         sum(r.humidity_pct) AS h_sum, count(r.humidity_pct) AS h_n,
         CAST(sum(r.epsilon_bound) * 100000 AS HUGEINT) AS ei, count(r.epsilon_bound) AS en,
         sum(r.battery_level_pct) AS b_sum, CAST(sum(r.battery_level_pct) * 100 AS HUGEINT) AS bi,
         count(r.battery_level_pct) AS bn,
         count(DISTINCT r.node_id) AS active_nodes
  FROM kernel_readings r JOIN sensor_nodes n ON n.node_id = r.node_id
  GROUP BY n.zone_id
), s AS (
  SELECT *, CAST(10000 AS HUGEINT) * bn * en * total_readings AS d,
         4 * bi * 10 * en * total_readings + 30 * CAST(10000 AS HUGEINT) * bn * en * total_readings
         - 3 * ei * bn * total_readings + 30 * kernel_readings * CAST(10000 AS HUGEINT) * bn * en AS x
  FROM m
)
SELECT s.zone_id, z.zone_name, z.zone_type, s.active_nodes, s.total_readings, s.kernel_readings,
  {rdiv('s.kernel_readings * 100', 0, 's.total_readings', 1, 4)} AS kernel_efficiency_ratio_pct,
  {rdiv('s.e_sum', 4, '1000', 3, 20)} AS total_energy_uj,
  {rdiv('s.t_sum', 2, 's.t_n', 2, 10)} AS avg_temp_c,
  {rdiv('s.h_sum', 2, 's.h_n', 2, 9)} AS avg_humidity_pct,
  {rdiv('CAST(s.ei AS DECIMAL(38,0)) * CAST(0.00001 AS DECIMAL(6,5))', 5, 's.en', 5, 7)} AS avg_approx_quality,
  {rdiv('s.b_sum', 2, 's.bn', 1, 5)} AS avg_battery_pct,
  CAST(CAST(CASE WHEN s.bn > 0 THEN {rdiv('s.x * 10', 0, 's.d', 0, 38)} END AS DECIMAL(38,0))
       * CAST(0.1 AS DECIMAL(2,1)) AS DECIMAL(8,1)) AS network_health_score
FROM s JOIN sensor_zones z ON z.zone_id = s.zone_id
"""

READINGS_WITHIN_EPSILON_LIMIT = "SELECT * FROM kernel_readings WHERE epsilon_bound <= 0.02"


# ---------------------------------------------------------------- data-quality checks

REQUIRED_VALUES_PER_COLUMN = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) FILTER (WHERE {col} IS NULL) AS null_rows FROM {table}"
    for table, cols in (
        ("sensor_zones", ("zone_id", "zone_name", "zone_type")),
        ("sensor_nodes", ("node_id", "node_code", "zone_id", "latitude", "longitude", "battery_capacity_mah",
                          "is_kernel_capable")),
        ("kernel_readings", ("reading_id", "node_id", "date_key", "reading_time", "is_kernel_node", "epsilon_bound")),
    ) for col in cols)

PRIMARY_KEY_VIOLATIONS = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, CAST({key} AS BIGINT) AS key_value, count(*) AS occurrences FROM {table} "
    f"GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1"
    for table, key in (("sensor_zones", "zone_id"), ("sensor_nodes", "node_id"), ("kernel_readings", "reading_id")))

REPEATED_FEED_MESSAGES = """
SELECT msg_id, count(*) AS copies,
       count(DISTINCT (node_id, reading_time, temperature_c, humidity_pct, pressure_hpa, is_kernel_node, epsilon_bound,
                       hop_count, energy_consumed_nj, battery_level_pct, received_at)) = 1 AS identical
FROM reading_feed GROUP BY msg_id HAVING count(*) > 1
"""

SHARED_NODE_CODES = """
SELECT node_code, count(*) AS nodes, list(node_id ORDER BY node_id) AS node_ids
FROM sensor_nodes GROUP BY node_code HAVING count(*) > 1
"""

SHARED_FOLDED_NODE_CODES = """
SELECT lower(rtrim(node_code)) AS folded_code, count(*) AS nodes, list(node_id ORDER BY node_id) AS node_ids,
       list_sort(list_distinct(list(node_code))) AS codes
FROM sensor_nodes WHERE node_code IS NOT NULL GROUP BY lower(rtrim(node_code)) HAVING count(*) > 1
"""

MISSING_PARENTS = """
SELECT 'node_zone' AS relation, CAST(zone_id AS BIGINT) AS missing_key, count(*) AS rows FROM sensor_nodes
WHERE zone_id IS NOT NULL AND zone_id NOT IN (SELECT zone_id FROM sensor_zones WHERE zone_id IS NOT NULL) GROUP BY zone_id
UNION ALL
SELECT 'reading_node', CAST(node_id AS BIGINT), count(*) FROM kernel_readings
WHERE node_id IS NOT NULL AND node_id NOT IN (SELECT node_id FROM sensor_nodes WHERE node_id IS NOT NULL) GROUP BY node_id
UNION ALL
SELECT 'reading_date', CAST(date_key AS BIGINT), count(*) FROM kernel_readings
WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM calendar_days WHERE date_key IS NOT NULL) GROUP BY date_key
"""

REPEATED_NODE_TIMES = """
SELECT node_id, reading_time, count(*) AS copies, list(reading_id ORDER BY reading_id) AS reading_ids,
       count(DISTINCT (date_key, temperature_c, humidity_pct, pressure_hpa, is_kernel_node, epsilon_bound, hop_count,
                       energy_consumed_nj, battery_level_pct)) > 1 AS conflicting
FROM kernel_readings GROUP BY node_id, reading_time HAVING count(*) > 1
"""

DATE_KEY_MISMATCHES = """
SELECT reading_id, node_id, reading_time, date_key,
       CAST(year(reading_time) * 10000 + month(reading_time) * 100 + day(reading_time) AS INTEGER) AS expected_date_key
FROM kernel_readings
WHERE date_key IS DISTINCT FROM CAST(year(reading_time) * 10000 + month(reading_time) * 100 + day(reading_time) AS INTEGER)
"""

IMPOSSIBLE_VALUES = """
SELECT reading_id, 'humidity_range' AS rule, CAST(humidity_pct AS DECIMAL(14,5)) AS value FROM kernel_readings
WHERE humidity_pct < 0 OR humidity_pct > 100
UNION ALL SELECT reading_id, 'battery_range', CAST(battery_level_pct AS DECIMAL(14,5)) FROM kernel_readings
WHERE battery_level_pct < 0 OR battery_level_pct > 100
UNION ALL SELECT reading_id, 'epsilon_range', CAST(epsilon_bound AS DECIMAL(14,5)) FROM kernel_readings
WHERE epsilon_bound <= 0 OR epsilon_bound >= 1
UNION ALL SELECT reading_id, 'energy_negative', CAST(energy_consumed_nj AS DECIMAL(14,5)) FROM kernel_readings
WHERE energy_consumed_nj < 0
UNION ALL SELECT reading_id, 'hops_range', CAST(hop_count AS DECIMAL(14,5)) FROM kernel_readings
WHERE hop_count < 0 OR hop_count > 255
"""

INELIGIBLE_KERNEL_NODES = """
SELECT r.node_id, n.node_code, count(*) FILTER (WHERE r.is_kernel_node) AS flagged_readings, count(*) AS readings
FROM kernel_readings r JOIN sensor_nodes n ON n.node_id = r.node_id
WHERE n.is_kernel_capable = false
GROUP BY r.node_id, n.node_code HAVING count(*) FILTER (WHERE r.is_kernel_node) > 0
"""

OVERLONG_TEXT = """
SELECT 'sensor_zones' AS table_name, CAST(zone_id AS BIGINT) AS key_value, 'zone_name' AS column_name,
       CAST(length(zone_name) AS INTEGER) AS length FROM sensor_zones WHERE length(zone_name) > 80
UNION ALL SELECT 'sensor_zones', CAST(zone_id AS BIGINT), 'zone_type', CAST(length(zone_type) AS INTEGER)
FROM sensor_zones WHERE length(zone_type) > 30
UNION ALL SELECT 'sensor_nodes', CAST(node_id AS BIGINT), 'node_code', CAST(length(node_code) AS INTEGER)
FROM sensor_nodes WHERE length(node_code) > 20
"""

UNKNOWN_ZONE_TYPES = """
SELECT zone_id, zone_type,
       CASE lower(trim(replace(zone_type, '-', ' ')))
         WHEN 'environmental' THEN 'Environmental' WHEN 'industrial' THEN 'Industrial' WHEN 'smart city' THEN 'Smart City'
       END AS suggested
FROM sensor_zones
WHERE zone_type IS NULL OR zone_type NOT IN ('Environmental', 'Industrial', 'Smart City')
"""

# ---------------------------------------------------------------- summaries, radio model and views

NODE_DAY_SUMMARY = """
SELECT node_id, CAST(reading_time AS DATE) AS reading_date, count(*) AS readings,
       count(*) FILTER (WHERE is_kernel_node) AS kernel_readings,
       CAST(sum(energy_consumed_nj) AS DECIMAL(20,4)) AS energy_nj,
       min(battery_level_pct) AS min_battery_pct, max(battery_level_pct) AS max_battery_pct,
       max(epsilon_bound) AS max_epsilon, min(reading_time) AS first_time, max(reading_time) AS last_time
FROM kernel_readings GROUP BY node_id, CAST(reading_time AS DATE)
"""

KERNEL_ENERGY_SHARE_BY_ZONE_DAY = f"""
WITH g AS (
  SELECT n.zone_id, CAST(r.reading_time AS DATE) AS reading_date, count(*) AS readings,
         count(*) FILTER (WHERE r.is_kernel_node) AS kernel_readings,
         CAST(sum(r.energy_consumed_nj) AS DECIMAL(20,4)) AS total_energy_nj,
         CASE WHEN count(r.energy_consumed_nj) > 0
              THEN CAST(coalesce(sum(r.energy_consumed_nj) FILTER (WHERE r.is_kernel_node), 0) AS DECIMAL(20,4)) END
           AS kernel_energy_nj
  FROM kernel_readings r JOIN sensor_nodes n ON n.node_id = r.node_id
  GROUP BY n.zone_id, CAST(r.reading_time AS DATE)
)
SELECT zone_id, reading_date, readings, kernel_readings, total_energy_nj, kernel_energy_nj,
  {rdiv('(total_energy_nj - kernel_energy_nj) * 1000000', 0, 'CAST(total_energy_nj * 10000 AS HUGEINT)', 2, 6)} AS energy_saving_pct
FROM g
"""

RELAY_ENERGY_BY_NODE = """
SELECT node_id, count(*) AS readings,
       CAST(sum(CASE WHEN hop_count > 1 THEN hop_count - 1 ELSE 0 END) AS BIGINT) AS relays,
       CAST(sum(CASE WHEN hop_count > 1 THEN hop_count - 1 ELSE 0 END) * 200000 AS DECIMAL(20,4)) AS receive_nj
FROM kernel_readings GROUP BY node_id
"""

TOP_FIVE_ENERGY_NODES_PER_ZONE = """
WITH t AS (
  SELECT n.zone_id, r.node_id, n.node_code, CAST(sum(r.energy_consumed_nj) AS DECIMAL(20,4)) AS total_energy_nj,
         count(*) AS readings
  FROM kernel_readings r JOIN sensor_nodes n ON n.node_id = r.node_id
  GROUP BY n.zone_id, r.node_id, n.node_code HAVING count(r.energy_consumed_nj) > 0
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY zone_id ORDER BY total_energy_nj DESC, node_id) AS INTEGER) AS rank FROM t
)
SELECT zone_id, rank, node_id, node_code, total_energy_nj, readings FROM ranked WHERE rank <= 5
"""

NODES_SILENT_FOR_A_DAY = """
WITH last AS (SELECT node_id, max(reading_time) AS last_seen, count(*) AS readings FROM kernel_readings GROUP BY node_id)
SELECT n.node_id, n.node_code, n.zone_id, l.last_seen, coalesce(l.readings, 0) AS readings
FROM sensor_nodes n LEFT JOIN last l ON l.node_id = n.node_id
WHERE l.last_seen IS NULL OR l.last_seen <= (SELECT max(reading_time) FROM kernel_readings) - INTERVAL 24 HOURS
"""

ZONE_TYPE_LIMIT_BREACHES = """
SELECT z.zone_id, z.zone_name, z.zone_type, count(*) AS readings,
       count(*) FILTER (WHERE r.epsilon_bound > l.max_epsilon) AS epsilon_alerts,
       count(*) FILTER (WHERE r.battery_level_pct < l.min_battery_pct) AS battery_alerts,
       count(*) FILTER (WHERE r.temperature_c > l.max_temperature_c) AS temperature_alerts
FROM kernel_readings r JOIN sensor_nodes n ON n.node_id = r.node_id
JOIN sensor_zones z ON z.zone_id = n.zone_id JOIN zone_limits l ON l.zone_type = z.zone_type
GROUP BY z.zone_id, z.zone_name, z.zone_type
"""

FLAT_READINGS = """
SELECT r.*, n.node_code, n.zone_id, z.zone_name, z.zone_type, n.is_kernel_capable, c.full_date, c.year, c.month,
       c.month_name
FROM kernel_readings r JOIN sensor_nodes n ON n.node_id = r.node_id JOIN sensor_zones z ON z.zone_id = n.zone_id
JOIN calendar_days c ON c.date_key = r.date_key
"""

CALENDAR_OVER_READING_DAYS = """
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
       CAST(year(d) AS SMALLINT) AS year, CAST(month(d) AS SMALLINT) AS month, monthname(d) AS month_name
FROM (SELECT unnest(generate_series(min(CAST(reading_time AS DATE)), max(CAST(reading_time AS DATE)), INTERVAL 1 DAY)) AS d
      FROM kernel_readings)
"""

READINGS_IN_TIME_ORDER = """
SELECT reading_id, row_number() OVER (ORDER BY reading_time, node_id, reading_id) AS seq FROM kernel_readings
"""

ROWS_PER_DAY_KEY = "SELECT date_key, count(*) AS rows FROM kernel_readings GROUP BY date_key"

HOP_ENERGY_BY_ZONE = f"""
WITH g AS (
  SELECT n.zone_id, z.zone_name, r.hop_count, count(*) AS readings,
         CAST(sum(r.energy_consumed_nj) AS DECIMAL(20,4)) AS total_energy_nj, count(r.energy_consumed_nj) AS en
  FROM kernel_readings r JOIN sensor_nodes n ON r.node_id = n.node_id JOIN sensor_zones z ON n.zone_id = z.zone_id
  GROUP BY n.zone_id, z.zone_name, r.hop_count)
SELECT zone_id, zone_name, hop_count, readings, total_energy_nj,
  {rdiv('total_energy_nj', 4, 'en', 4, 14)} AS avg_energy_per_reading_nj,
  {rdiv('readings * 100', 0, 'sum(readings) OVER (PARTITION BY zone_id)', 2, 5)} AS zone_reading_share_pct
FROM g
"""

ZONE_DAYS_BEYOND_THREE_SIGMA = f"""
WITH d AS (
  SELECT n.zone_id, z.zone_name, CAST(r.reading_time AS DATE) AS reading_date, count(*) AS readings,
         sum(r.temperature_c) AS ts, count(r.temperature_c) AS tn, sum(r.humidity_pct) AS hs, count(r.humidity_pct) AS hn
  FROM kernel_readings r JOIN sensor_nodes n ON r.node_id = n.node_id JOIN sensor_zones z ON n.zone_id = z.zone_id
  GROUP BY n.zone_id, z.zone_name, CAST(r.reading_time AS DATE)),
m AS (SELECT *, CAST(ts AS DOUBLE) / NULLIF(tn, 0) AS tm, CAST(hs AS DOUBLE) / NULLIF(hn, 0) AS hm FROM d),
s AS (
  SELECT zone_id, zone_name, reading_date, readings,
    {rdiv('ts', 2, 'tn', 2, 8)} AS avg_temp_c,
    {rdiv('hs', 2, 'hn', 2, 7)} AS avg_humidity_pct,
    round((tm - avg(tm) OVER (PARTITION BY zone_id)) / NULLIF(stddev_samp(tm) OVER (PARTITION BY zone_id), 0), 3) AS temp_z,
    round((hm - avg(hm) OVER (PARTITION BY zone_id)) / NULLIF(stddev_samp(hm) OVER (PARTITION BY zone_id), 0), 3) AS humidity_z
  FROM m)
SELECT * FROM s WHERE abs(temp_z) > 3 OR abs(humidity_z) > 3
"""

BATTERY_DEPLETION_BY_NODE = """
WITH d AS (
  SELECT node_id, CAST(reading_time AS DATE) AS day, min(battery_level_pct) AS y
  FROM kernel_readings WHERE battery_level_pct IS NOT NULL GROUP BY ALL
), s AS (
  SELECT node_id, count(*) AS days, max(day) AS last_date, arg_max(y, day) AS last_min,
         count(*) * sum(date_diff('day', DATE '1970-01-01', day) * CAST(y * 100 AS HUGEINT))
           - sum(date_diff('day', DATE '1970-01-01', day)) * sum(CAST(y * 100 AS HUGEINT)) AS up,
         count(*) * sum(date_diff('day', DATE '1970-01-01', day) * date_diff('day', DATE '1970-01-01', day))
           - sum(date_diff('day', DATE '1970-01-01', day)) * sum(date_diff('day', DATE '1970-01-01', day)) AS across
  FROM d GROUP BY node_id
)
SELECT s.node_id, n.node_code, n.zone_id, s.days, s.last_date, s.last_min AS last_min_battery_pct,
  CAST(up AS DOUBLE) / nullif(100 * CAST(across AS DOUBLE), 0) AS slope_pct_per_day,
  CASE WHEN last_min <= 20 THEN 0.0::DOUBLE
       WHEN up < 0 THEN CAST(last_min - 20 AS DOUBLE) * 100 * CAST(across AS DOUBLE) / -CAST(up AS DOUBLE) END AS days_to_critical
FROM s JOIN sensor_nodes n ON n.node_id = s.node_id
"""

RUNS_BEYOND_LIMITS = """
WITH v AS (
  SELECT r.reading_id, r.node_id, n.zone_id, r.reading_time, u.rule, u.value, coalesce(u.broken, false) AS broken
  FROM kernel_readings r JOIN sensor_nodes n ON n.node_id = r.node_id
  JOIN sensor_zones z ON z.zone_id = n.zone_id JOIN zone_limits l ON l.zone_type = z.zone_type,
  LATERAL (VALUES ('epsilon', CAST(epsilon_bound AS DECIMAL(9,5)), epsilon_bound > max_epsilon),
                  ('battery', CAST(battery_level_pct AS DECIMAL(9,5)), battery_level_pct < min_battery_pct),
                  ('temperature', CAST(temperature_c AS DECIMAL(9,5)), temperature_c > max_temperature_c)) u(rule, value, broken)
  WHERE u.value IS NOT NULL
), g AS (
  SELECT *, count(*) FILTER (WHERE NOT broken) OVER (PARTITION BY node_id, zone_id, rule ORDER BY reading_time, reading_id
                                                     ROWS UNBOUNDED PRECEDING) AS run,
         count(*) FILTER (WHERE NOT broken) OVER (PARTITION BY node_id, zone_id, rule) AS last_run
  FROM v
)
SELECT rule, arg_min(reading_id, (reading_time, reading_id)) AS first_reading_id, node_id, zone_id,
  min(reading_time) AS first_time, max(reading_time) AS last_time, count(*) AS readings,
  CASE WHEN rule = 'battery' THEN min(value) ELSE max(value) END AS worst_value, run = last_run AS is_open
FROM g WHERE broken GROUP BY rule, node_id, zone_id, run, last_run
"""

_HOURLY_MEANS = """
  SELECT n.zone_id, z.zone_name, date_trunc('hour', r.reading_time) AS hour,
    {temperature} AS t, {humidity} AS h
  FROM kernel_readings r JOIN sensor_nodes n ON n.node_id = r.node_id JOIN sensor_zones z ON z.zone_id = n.zone_id
  WHERE r.temperature_c IS NOT NULL AND {readings} GROUP BY ALL
"""
_MEANS = {"temperature": rdiv("sum(r.temperature_c)", 2, "count(*)", 2, 10),
          "humidity": rdiv("sum(r.humidity_pct)", 2, "nullif(count(r.humidity_pct), 0)", 2, 9)}

TREND_ERROR_BY_ZONE = f"""
WITH f AS ({_HOURLY_MEANS.format(readings="true", **_MEANS)}), k AS ({_HOURLY_MEANS.format(readings="r.is_kernel_node", **_MEANS)}),
e AS (
  SELECT f.zone_id, f.zone_name, k.zone_id IS NULL AS missing, abs(f.t - k.t) AS t, abs(f.h - k.h) AS h
  FROM f LEFT JOIN k ON k.zone_id = f.zone_id AND k.zone_name = f.zone_name AND k.hour = f.hour
)
SELECT zone_id, zone_name, count(*) AS hours, count(*) FILTER (WHERE missing) AS missing_hours,
  {rdiv("sum(t)", 2, "nullif(count(t), 0)", 4, 10)} AS mean_temp_error_c, max(t) AS max_temp_error_c,
  {rdiv("sum(h)", 2, "nullif(count(h), 0)", 4, 9)} AS mean_humidity_error_pct, max(h) AS max_humidity_error_pct
FROM e GROUP BY zone_id, zone_name
"""

CHECK_AND_MONITORING_STATEMENTS = {
    "battery_depletion_forecast": BATTERY_DEPLETION_BY_NODE,
    "limit_incidents": RUNS_BEYOND_LIMITS,
    "kernel_trend_error": TREND_ERROR_BY_ZONE,
    "check_required_values": REQUIRED_VALUES_PER_COLUMN,
    "check_primary_keys": PRIMARY_KEY_VIOLATIONS,
    "check_duplicate_messages": REPEATED_FEED_MESSAGES,
    "check_node_codes": SHARED_NODE_CODES,
    "check_node_codes_folded": SHARED_FOLDED_NODE_CODES,
    "check_orphans": MISSING_PARENTS,
    "check_reading_uniqueness": REPEATED_NODE_TIMES,
    "check_date_key_agreement": DATE_KEY_MISMATCHES,
    "check_value_ranges": IMPOSSIBLE_VALUES,
    "check_kernel_eligibility": INELIGIBLE_KERNEL_NODES,
    "check_text_lengths": OVERLONG_TEXT,
    "check_zone_types": UNKNOWN_ZONE_TYPES,
    "node_daily_summary": NODE_DAY_SUMMARY,
    "kernel_energy_saving": KERNEL_ENERGY_SHARE_BY_ZONE_DAY,
    "receive_energy": RELAY_ENERGY_BY_NODE,
    "top_energy_nodes": TOP_FIVE_ENERGY_NODES_PER_ZONE,
    "silent_nodes": NODES_SILENT_FOR_A_DAY,
    "zone_type_alerts": ZONE_TYPE_LIMIT_BREACHES,
    "denormalize_readings": FLAT_READINGS,
    "build_calendar": CALENDAR_OVER_READING_DAYS,
    "number_readings": READINGS_IN_TIME_ORDER,
    "write_fact_partitioned": ROWS_PER_DAY_KEY,
    "hop_energy_profile": HOP_ENERGY_BY_ZONE,
    "zone_day_anomalies": ZONE_DAYS_BEYOND_THREE_SIGMA,
}


def sql_statements() -> dict[str, str]:
    """Query name to the DuckDB statement of its result."""
    return {
        "energy_audit": ENERGY_BY_ZONE_DAY,
        "quality_gated_energy_audit": ENERGY_BY_ZONE_DAY_GATED,
        "calendar_summary_month": ENERGY_BY_ZONE_MONTH,
        "calendar_summary_week": ENERGY_BY_ZONE_ISO_WEEK,
        "hourly_trend": HOURLY_TREND_ROWS,
        "hourly_trend_time_window": HOURLY_TREND_CLOCK_HOURS,
        "epsilon_quality": EPSILON_QUALITY_BY_NODE,
        "violation_alerts": NODES_OVER_FIVE_PCT_VIOLATIONS,
        "battery_forecast": BATTERY_FORECAST_BY_NODE,
        "battery_forecast_corrected": BATTERY_FORECAST_CORRECTED_BY_NODE,
        "battery_alerts": BATTERY_BELOW_FORTY_PCT,
        "zone_dashboard": ZONE_DASHBOARD_BY_ZONE,
        "quality_gate": READINGS_WITHIN_EPSILON_LIMIT,
        **CHECK_AND_MONITORING_STATEMENTS,
    }

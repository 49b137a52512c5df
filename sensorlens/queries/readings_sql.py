"""DuckDB equivalents of the queries in ``readings``."""

from sensorlens.operators.segments import MAX_SEGMENT_SAMPLES
from sensorlens.queries.inputs_sql import (
    FINITE_SENSORS,
    UNPIVOT_SENSORS,
    READINGS_CTE,
    SAMPLE_ORDER,
    SENSOR_LISTS,
)

_IDENTIFIED_CTE = "identified AS (SELECT * FROM readings WHERE device_id IS NOT NULL AND ts IS NOT NULL)"

_MEAN_AGGREGATES = """count(*) AS n_readings, avg(voltage) AS voltage, avg(amperage) AS amperage,
    avg(temperature) AS temperature, avg(irradiance) AS irradiance"""

READING_VALIDATION = f"""
SELECT CASE WHEN device_id IS NULL THEN 'no_device'
            WHEN ts IS NULL THEN 'no_time'
            WHEN voltage IS NULL OR amperage IS NULL OR temperature IS NULL OR irradiance IS NULL
                THEN 'null_sensor'
            WHEN NOT ({FINITE_SENSORS}) THEN 'nonfinite_sensor'
            ELSE 'ok' END AS verdict,
       count(*) AS n_rows, count(DISTINCT device_id) AS n_devices,
       count(*) FILTER (NOT regexp_full_match(device_id, '[A-Za-z0-9]{{10}}')) AS n_odd_ids
FROM panel_readings GROUP BY ALL
"""

SENSOR_HEALTH = f"""
WITH {READINGS_CTE}, {_IDENTIFIED_CTE},
samples AS (SELECT device_id, reading_day, {UNPIVOT_SENSORS} FROM identified)
SELECT device_id, reading_day, sensor,
       count(*) FILTER (value IS NULL) AS n_null,
       count(*) FILTER (NOT isfinite(value)) AS n_nonfinite,
       count(*) FILTER (isfinite(value)) AS n_finite,
       min(value::DOUBLE) FILTER (isfinite(value)) AS min_value,
       max(value::DOUBLE) FILTER (isfinite(value)) AS max_value,
       avg(value) FILTER (isfinite(value)) AS mean_value,
       CASE WHEN n_finite = 0 THEN 'dead'
            WHEN n_finite >= 30 AND min_value = max_value THEN 'stuck'
            ELSE 'ok' END AS health
FROM samples GROUP BY device_id, reading_day, sensor
"""

SERIES_COVERAGE = f"""
WITH {READINGS_CTE}, {_IDENTIFIED_CTE},
slotted AS (
    SELECT *, if({FINITE_SENSORS}, time_bucket(INTERVAL 20 SECOND, ts), NULL) AS slot,
           count(*) OVER (PARTITION BY device_id, slot) AS sharing
    FROM identified
)
SELECT device_id, reading_day, count(slot) AS n_samples, count(*) - count(slot) AS n_dropped,
       count(DISTINCT slot) AS n_slots, count(DISTINCT slot) FILTER (sharing > 1) AS n_crowded_slots,
       n_slots / 4320 AS coverage
FROM slotted GROUP BY device_id, reading_day
"""

SAMPLING_GAPS = f"""
WITH {READINGS_CTE},
neighbours AS (
    SELECT device_id, ts AS gap_start, lead(ts) OVER (PARTITION BY device_id, reading_day ORDER BY ts) AS gap_end
    FROM usable
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
       floor(gap_seconds / 20)::BIGINT - 1 AS n_missed
FROM neighbours WHERE gap_seconds >= 40
"""

DEVICE_SERIES = f"""
WITH {READINGS_CTE}
SELECT device_id, reading_day, count(*) AS n_samples, min(ts) AS first_ts, max(ts) AS last_ts, {SENSOR_LISTS}
FROM usable GROUP BY device_id, reading_day
"""

DEVICE_SERIES_SEGMENTS = f"""
WITH {READINGS_CTE},
numbered AS (
    SELECT *, count(*) OVER (PARTITION BY device_id, reading_day) AS n_samples,
           row_number() OVER (PARTITION BY device_id, reading_day ORDER BY {SAMPLE_ORDER}) - 1 AS i
    FROM usable
)
SELECT device_id, reading_day, n_samples, i - i % {MAX_SEGMENT_SAMPLES} AS first_sample, {SENSOR_LISTS}
FROM numbered GROUP BY device_id, reading_day, n_samples, first_sample
"""

RUNNING_SERIES = f"""
WITH {READINGS_CTE}, {_IDENTIFIED_CTE},
days AS (
    SELECT device_id, reading_day, list(voltage ORDER BY ts, voltage) FILTER (voltage IS NOT NULL) AS history
    FROM identified GROUP BY ALL
),
instants AS (
    SELECT device_id, reading_day, ts, count(*) AS n_readings,
           (sum(count(voltage)) OVER (PARTITION BY device_id, reading_day ORDER BY ts))::BIGINT AS n_history
    FROM identified GROUP BY device_id, reading_day, ts
)
SELECT device_id, ts, n_readings, n_history,
       coalesce(history[greatest(n_history - 14, 1):n_history], []) AS recent_voltage
FROM instants JOIN days USING (device_id, reading_day)
"""

SERIES_REGULAR_GRID = f"""
WITH {READINGS_CTE},
slots AS (
    SELECT device_id, time_bucket(INTERVAL 20 SECOND, ts) AS slot_start, {_MEAN_AGGREGATES}
    FROM usable GROUP BY device_id, slot_start
),
spans AS (
    SELECT a, b, date_diff('second', a.slot_start, b.slot_start) // 20 AS distance
    FROM slots a ASOF JOIN slots b ON a.device_id = b.device_id AND a.slot_start < b.slot_start
    WHERE a.slot_start::DATE = b.slot_start::DATE AND distance <= 16
),
steps AS (SELECT *, unnest(range(1, distance)) AS step FROM spans)
SELECT * FROM slots
UNION ALL
SELECT a.device_id, a.slot_start + to_seconds(20 * step), 0,
       a.voltage + (b.voltage - a.voltage) * step / distance,
       a.amperage + (b.amperage - a.amperage) * step / distance,
       a.temperature + (b.temperature - a.temperature) * step / distance,
       a.irradiance + (b.irradiance - a.irradiance) * step / distance
FROM steps
"""

SERIES_DOWNSAMPLE = f"""
WITH {READINGS_CTE}
SELECT device_id, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket_start, {_MEAN_AGGREGATES}
FROM usable GROUP BY device_id, bucket_start
"""

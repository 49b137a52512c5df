"""DuckDB equivalents of the ``streams`` output tables after the full message log has been processed."""

from sensorlens.queries.diagnostics_sql import BASELINE_CTE, Z_SCORES
from sensorlens.queries.inputs_sql import DECODED_CTE, SENSOR_LISTS
from sensorlens.queries.metrics_sql import WORKER_UTILIZATION
from sensorlens.queries.signals_sql import MORLET_SHAPE, build_coefficients_cte

STREAM_DECODE_SINK = f"""
WITH {DECODED_CTE} SELECT * EXCLUDE (broker_ts, status, key_mismatch) FROM decoded WHERE status = 'ok'
"""

STREAM_DROP_REDELIVERIES = f"""
WITH {DECODED_CTE} SELECT DISTINCT device_id, ts, voltage, amperage, temperature, irradiance FROM live
"""

STREAM_TUMBLING_SERIES = f"""
WITH {DECODED_CTE}
SELECT device_id, date_trunc('hour', ts) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS n_samples, {SENSOR_LISTS}
FROM live GROUP BY device_id, window_start
"""

STREAM_CLOSED_WINDOWS = f"""
WITH {DECODED_CTE},
timely AS (
    SELECT *, date_trunc('hour', ts) AS window_start, window_start + INTERVAL 70 MINUTE AS closes
    FROM live WHERE broker_ts < closes AND closes <= (SELECT max(broker_ts) FROM messages)
),
{build_coefficients_cte("timely", "device_id, window_start", MORLET_SHAPE, 8, [1, 2])}
SELECT device_id, window_start, n_samples, sum(value * value) AS burst_energy
FROM coefficients WHERE sensor = 'voltage' GROUP BY ALL
"""

STREAM_SILENT_DEVICES = f"""
WITH {DECODED_CTE},
signs AS (
    SELECT device_id, broker_ts AS last_seen_ts,
           lead(broker_ts) OVER (PARTITION BY device_id ORDER BY broker_ts) AS resumed_ts
    FROM decoded WHERE device_id IS NOT NULL
)
SELECT * FROM signs
WHERE coalesce(resumed_ts, (SELECT max(broker_ts) FROM messages)) > last_seen_ts + INTERVAL 15 MINUTE
"""

STREAM_VI_ALERTS = f"""
WITH {DECODED_CTE}, {BASELINE_CTE},
scored AS (SELECT *, {Z_SCORES} FROM live JOIN baseline ON band = floor(irradiance::DOUBLE / 50))
SELECT device_id, time_bucket(INTERVAL 10 MINUTE, ts) AS window_start, count(*) AS n_scored,
       count(*) FILTER (abs_z > 3) AS n_flagged, min(ts) FILTER (abs_z > 3) AS first_flagged_ts,
       max(abs_z) AS max_abs_z
FROM scored GROUP BY ALL HAVING n_flagged >= 3
"""

STREAM_WORKER_UTILIZATION = WORKER_UTILIZATION

"""DuckDB equivalents of the queries in ``messages``."""

from sensorlens.queries.inputs_sql import DECODED_CTE, IS_USABLE, MESSAGES_CTE

PARSE_PLANT_CSV = r"""
WITH lines AS (
    SELECT record_id,
           [nullif(trim(field, ' ' || chr(9) || chr(10) || chr(13)), '')
            FOR field IN string_split(record_text, ',')] AS f
    FROM plant_records WHERE record_format = 'csv'
),
timed AS (SELECT *, make_timestamp(epoch_us(try_cast(f[2] AS TIMESTAMPTZ))) AS ts FROM lines),
judged AS (
    SELECT *, coalesce(
        len(f) = 6
        AND (f[2] IS NULL OR (year(ts) BETWEEN 1 AND 9999 AND f[2] NOT LIKE '0000%' AND regexp_full_match(f[2],
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')))
        AND list_bool_and([
            v IS NULL OR coalesce(regexp_full_match(v, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
                                  AND isfinite(try_cast(v AS FLOAT)), false)
            FOR v IN f[3:6]]),
        false) AS ok
    FROM timed
)
SELECT record_id, if(ok, 'ok', 'malformed') AS status, if(ok, f[1], NULL) AS device_id, if(ok, ts, NULL) AS ts,
       if(ok, f[3], NULL)::FLOAT AS voltage, if(ok, f[4], NULL)::FLOAT AS amperage,
       if(ok, f[5], NULL)::FLOAT AS temperature, if(ok, f[6], NULL)::FLOAT AS irradiance
FROM judged
"""

DECODE_MESSAGES = (
    f"WITH {DECODED_CTE} SELECT * EXCLUDE (batch_date, key_mismatch) FROM decoded"
)

MESSAGE_OFFSET_RANGES = f"""
WITH {MESSAGES_CTE}
SELECT topic, msg_partition, batch_date, min(msg_offset) AS start_offset, max(msg_offset) + 1 AS end_offset,
       count(*) AS n_messages, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       min(broker_ts) AS first_broker_ts, max(broker_ts) AS last_broker_ts
FROM messages GROUP BY ALL
"""

RUN_BATCH_PLAN = f"""
WITH {MESSAGES_CTE},
runs AS (SELECT run_id, topic, make_timestamp(epoch_us(triggered_ts))::DATE - 1 AS batch_date FROM run_triggers)
SELECT *, epoch_ms(batch_date) AS start_ms, epoch_ms(batch_date + 1) - 1 AS end_ms,
       topic || '_' || batch_date || 'T00-00-00_to_' || batch_date || 'T23-59-59.parquet' AS batch_name,
       (SELECT count(*) FROM messages m WHERE m.topic = runs.topic AND m.batch_date = runs.batch_date)
           AS n_messages
FROM runs
"""

MESSAGE_QUALITY_REPORT = f"""
WITH {DECODED_CTE}, marked AS (SELECT *, {IS_USABLE} AS usable FROM decoded)
SELECT topic, batch_date, count(*) AS n_messages,
       count(*) FILTER (status = 'tombstone') AS n_tombstones,
       count(*) FILTER (status = 'malformed') AS n_malformed,
       count(*) FILTER (status = 'ok' AND NOT usable) AS n_incomplete,
       count(*) FILTER (usable) AS n_usable,
       count(*) FILTER (key_mismatch) AS n_key_mismatch,
       n_usable - count(DISTINCT (device_id, ts, voltage, amperage, temperature, irradiance)) FILTER (usable)
           AS n_repeats,
       count(DISTINCT device_id) FILTER (usable) AS n_devices
FROM marked GROUP BY topic, batch_date
"""

LATE_ARRIVAL_REPORT = f"""
WITH {DECODED_CTE},
delays AS (
    SELECT *, (epoch_us(broker_ts) - epoch_us(ts)) / 1e6 AS delay,
           row_number() OVER (PARTITION BY topic, batch_date ORDER BY delay) AS place,
           count(*) OVER (PARTITION BY topic, batch_date) AS n
    FROM decoded WHERE ts IS NOT NULL
)
SELECT topic, batch_date, count(*) AS n_readings, count(*) FILTER (delay < 0) AS n_early,
       count(*) FILTER (delay > 600) AS n_late, count(*) FILTER (ts::DATE <> batch_date) AS n_other_day,
       max(delay) FILTER (place = (n + 1) // 2) AS median_delay_s,
       max(delay) FILTER (place = (99 * n + 99) // 100) AS p99_delay_s,
       max(delay) AS max_delay_s
FROM delays GROUP BY ALL
"""

BATCH_STREAM_RECONCILE = f"""
WITH {DECODED_CTE},
days AS (SELECT *, unnest(list_distinct([batch_date, ts::DATE])) AS calendar_day FROM live)
SELECT device_id, calendar_day,
       count(*) FILTER (batch_date = calendar_day) AS n_by_arrival,
       count(*) FILTER (ts::DATE = calendar_day) AS n_by_event,
       count(*) FILTER (ts::DATE = batch_date) AS n_both,
       n_by_arrival = n_both AND n_by_event = n_both AS agrees
FROM days GROUP BY device_id, calendar_day
"""

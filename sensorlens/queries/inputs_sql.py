"""Common table expressions shared by the DuckDB queries. Timestamps are returned as timezone-naive UTC."""

FINITE_SENSORS = "isfinite(voltage) AND isfinite(amperage) AND isfinite(temperature) AND isfinite(irradiance)"
IS_USABLE = (
    f"coalesce(device_id IS NOT NULL AND ts IS NOT NULL AND {FINITE_SENSORS}, false)"
)
SAMPLE_ORDER = "ts, voltage, amperage, temperature, irradiance"

SENSOR_LISTS = f"""
    list(voltage ORDER BY {SAMPLE_ORDER}) AS voltage,
    list(amperage ORDER BY {SAMPLE_ORDER}) AS amperage,
    list(temperature ORDER BY {SAMPLE_ORDER}) AS temperature,
    list(irradiance ORDER BY {SAMPLE_ORDER}) AS irradiance"""

UNPIVOT_SENSORS = """
    unnest(['voltage', 'amperage', 'temperature', 'irradiance']) AS sensor,
    unnest([voltage, amperage, temperature, irradiance]) AS value"""

READINGS_CTE = f"""
readings AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts), make_timestamp(epoch_us(ts))::DATE AS reading_day
    FROM panel_readings
),
usable AS (SELECT * FROM readings WHERE {IS_USABLE})"""

MESSAGES_CTE = """
messages AS (
    SELECT * REPLACE (make_timestamp(epoch_us(broker_ts)) AS broker_ts),
           make_timestamp(epoch_us(broker_ts))::DATE AS batch_date
    FROM topic_messages
)"""

_OPTIONAL_LONG_PATTERN = "(00|02(?:[89A-F].){0,9}[0-7].)"
_OPTIONAL_FLOAT_PATTERN = "(00|02.{8})"


def _decode_long_sql(field: str) -> str:
    """Build a SQL expression that decodes a hex-encoded optional zigzag varint."""
    byte = f"('0x' || substr({field}, 3 + 2 * i, 2))::INT"
    zigzag = f"list_sum([({byte} & 127)::HUGEINT << (7 * i) FOR i IN range(length({field}) // 2 - 1)])"
    return f"if({zigzag} % 2 = 0, {zigzag} // 2, -({zigzag} + 1) // 2)"


def _decode_float_sql(field: str) -> str:
    """Build a SQL expression that decodes a hex-encoded optional little-endian float."""
    bits = f"try_cast('0x' || {field}[9:10] || {field}[7:8] || {field}[5:6] || {field}[3:4] AS BIGINT)"
    exponent = f"(({bits} >> 23) & 255)"
    fraction = f"({bits} & 8388607)"
    return f"""((1 - 2 * ({bits} >> 31)) * CASE {exponent}
        WHEN 255 THEN if({fraction} = 0, 'inf'::DOUBLE, 'nan'::DOUBLE)
        WHEN 0 THEN {fraction} * pow(2, -149)
        ELSE ({fraction} + 8388608) * pow(2, {exponent} - 150) END)::FLOAT"""


DECODED_CTE = f"""{MESSAGES_CTE},
heads AS (
    SELECT *, hex(msg_value) AS bytes, regexp_extract(hex(msg_value), '^{_OPTIONAL_LONG_PATTERN}') AS head FROM messages
),
lengths AS (SELECT *, try_cast({_decode_long_sql("head")} AS INT)::BIGINT AS id_length FROM heads),
fields AS (
    SELECT *,
           try(decode(unhex(substr(bytes, length(head) + 1, 2 * id_length)))) AS payload_id,
           regexp_extract(substr(bytes, length(head) + 1 + 2 * coalesce(id_length, 0)),
                          '^{_OPTIONAL_LONG_PATTERN}{_OPTIONAL_FLOAT_PATTERN * 4}', ['time', 'v', 'a', 't', 'g']) AS rest
    FROM lengths
),
times AS (SELECT *, {_decode_long_sql("rest.time")} AS micros FROM fields),
judged AS (
    SELECT *, try(decode(msg_key)) AS key_id,
           CASE WHEN msg_value IS NULL THEN 'tombstone'
                WHEN rest.g <> '' AND (head = '00' OR (id_length >= 0 AND payload_id IS NOT NULL))
                     AND coalesce(micros, 0) BETWEEN -62135596800000000 AND 253402300799999999 THEN 'ok'
                ELSE 'malformed' END AS status
    FROM times
),
decoded AS (
    SELECT topic, msg_partition, msg_offset, broker_ts, batch_date, status,
           coalesce(status = 'ok' AND key_id <> payload_id, false) AS key_mismatch,
           coalesce(key_id, if(status = 'ok', payload_id, NULL)) AS device_id,
           make_timestamp(if(status = 'ok', micros, NULL)::BIGINT) AS ts,
           if(status = 'ok', {_decode_float_sql("rest.v")}, NULL) AS voltage,
           if(status = 'ok', {_decode_float_sql("rest.a")}, NULL) AS amperage,
           if(status = 'ok', {_decode_float_sql("rest.t")}, NULL) AS temperature,
           if(status = 'ok', {_decode_float_sql("rest.g")}, NULL) AS irradiance
    FROM judged
),
live AS (SELECT * FROM decoded WHERE {IS_USABLE})"""

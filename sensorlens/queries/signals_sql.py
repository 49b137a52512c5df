"""DuckDB equivalents of the queries in ``signals``.

The wavelet transform is a fixed linear filter, so it can be expressed in SQL as a join of samples and filter taps.
This is only practical for a few scales; the tests check the rest against an equivalent NumPy implementation.
"""

from sensorlens.queries.inputs_sql import UNPIVOT_SENSORS, READINGS_CTE, SAMPLE_ORDER

MORLET_SHAPE = "exp(-u * u / 2) * cos(5 * u)"
GAUSSIAN_SHAPE = "-2 * u * exp(-u * u) / pow(pi() / 2, 0.25)"


def build_coefficients_cte(
    source: str, keys: str, wavelet_expr: str, support: int, scales: list[int]
) -> str:
    """Build the CTEs ending in ``coefficients``, with one ``value`` per series, sensor, scale and sample ``t``."""
    return f"""
grid AS (SELECT m, m * {2 * support} / 1023 - {support} AS u FROM range(1024) points(m)),
integral AS (SELECT m, {2 * support} / 1023 * sum({wavelet_expr}) OVER (ORDER BY m) AS area FROM grid),
steps AS (
    SELECT scale, unnest(range({2 * support} * scale + 2)) AS k FROM (SELECT unnest({scales}) AS scale)
),
stretched AS (
    SELECT scale, k, if(k <= {2 * support} * scale, area, 0) AS h
    FROM steps LEFT JOIN integral ON m = 1023 * k // ({2 * support} * scale)
),
taps AS (
    SELECT scale, k - {support} * scale - 1 AS d,
           sqrt(scale) * (h - lag(h, 1, 0) OVER (PARTITION BY scale ORDER BY k)) AS w
    FROM stretched
),
samples AS (
    SELECT *, dense_rank() OVER (ORDER BY {keys}) AS series, count(*) OVER (PARTITION BY {keys}) AS n_samples,
           row_number() OVER (PARTITION BY {keys} ORDER BY {SAMPLE_ORDER}) - 1 AS t
    FROM {source}
),
filtered AS (
    SELECT series, scale, t - d AS t, sum(voltage * w) AS voltage, sum(amperage * w) AS amperage,
           sum(temperature * w) AS temperature, sum(irradiance * w) AS irradiance
    FROM samples JOIN taps ON d <= t AND d > t - n_samples
    GROUP BY 1, 2, 3
),
coefficients AS (
    SELECT {keys}, n_samples, ts, t, scale, {UNPIVOT_SENSORS}
    FROM filtered JOIN (SELECT {keys}, n_samples, ts, series, t FROM samples) USING (series, t)
)"""


CWT_GAUSSIAN = f"""
WITH {READINGS_CTE},
{build_coefficients_cte("usable", "device_id, reading_day", GAUSSIAN_SHAPE, 5, [1, 2, 4, 8, 16, 32, 64, 128])}
SELECT device_id, reading_day, sensor, scale, n_samples,
       max(value) FILTER (t = 0) AS coef_first, max(value) FILTER (t = n_samples // 2) AS coef_middle,
       max(value) FILTER (t = n_samples - 1) AS coef_last, min(value) AS coef_min, max(value) AS coef_max
FROM coefficients GROUP BY ALL
"""

ABRUPT_CHANGES = f"""
WITH {READINGS_CTE}, {build_coefficients_cte("usable", "device_id, reading_day", MORLET_SHAPE, 8, [1, 2])},
energies AS (
    SELECT device_id, reading_day, sensor, t AS sample_index, ts, sum(value * value) AS energy
    FROM coefficients WHERE t BETWEEN 17 AND n_samples - 17 GROUP BY ALL
)
SELECT *, energy / avg(energy) OVER (PARTITION BY device_id, reading_day, sensor) AS energy_ratio
FROM energies QUALIFY energy > 0.01 AND energy_ratio > 12
"""

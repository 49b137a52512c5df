"""DuckDB reference SQL for the ``diagnostics`` queries."""

from sensorlens.queries.inputs_sql import READINGS_CTE

_DAYLIGHT_CTE = f"""{READINGS_CTE},
daylight AS (
    SELECT *, voltage::DOUBLE * amperage AS power, floor(irradiance::DOUBLE / 50) AS band,
           irradiance::DOUBLE AS sun, irradiance * (temperature::DOUBLE - 25) AS heat
    FROM usable WHERE irradiance >= 50 AND irradiance < 2000
)"""

_HEALTHY_CTE = f"""{_DAYLIGHT_CTE},
healthy AS (
    SELECT * FROM daylight d SEMI JOIN fault_labels l
    ON d.device_id = l.device_id AND reading_day = label_day AND label_class = 5 AND fold = 'train'
)"""

BASELINE_CTE = f"""{_HEALTHY_CTE},
baseline AS (
    SELECT band, avg(voltage) AS voltage_mean, stddev_samp(voltage) AS voltage_deviation,
           avg(amperage) AS amperage_mean, stddev_samp(amperage) AS amperage_deviation
    FROM healthy GROUP BY band
    HAVING count(*) >= 30 AND count(DISTINCT voltage) > 1 AND count(DISTINCT amperage) > 1
)"""

Z_SCORES = """
    (voltage - voltage_mean) / voltage_deviation AS voltage_z,
    (amperage - amperage_mean) / amperage_deviation AS amperage_z,
    greatest(abs(voltage_z), abs(amperage_z)) AS abs_z"""

POWER_LOSS = f"""
WITH {_DAYLIGHT_CTE}, compared AS (SELECT *, avg(power) OVER (PARTITION BY band) AS expected FROM daylight)
SELECT device_id, reading_day, count(*) AS n_readings, sum(power) / 180 AS actual_wh,
       sum(expected) / 180 AS expected_wh, expected_wh - actual_wh AS loss_wh,
       if(expected_wh > 0, loss_wh / expected_wh, NULL) AS loss_ratio
FROM compared GROUP BY device_id, reading_day
"""

VI_DEVIATION = f"""
WITH {BASELINE_CTE}, scored AS (SELECT *, {Z_SCORES} FROM daylight JOIN baseline USING (band))
SELECT device_id, reading_day, count(*) AS n_scored, count(*) FILTER (abs_z > 3) AS n_flagged,
       avg(voltage_z) AS mean_voltage_z, avg(amperage_z) AS mean_amperage_z
FROM scored GROUP BY ALL
"""

IV_CURVE = f"""
WITH {_DAYLIGHT_CTE},
curves AS (
    SELECT device_id, (floor(irradiance::DOUBLE / 100) * 100)::INT AS irradiance_from,
           (floor(temperature::DOUBLE / 10) * 10)::INT AS temperature_from,
           (floor(voltage::DOUBLE / 2) * 2)::INT AS voltage_from,
           count(*) AS n_readings, avg(amperage) AS mean_amperage
    FROM daylight WHERE voltage >= 0 AND voltage < 1500 AND temperature >= -50 AND temperature < 150
    GROUP BY ALL
)
SELECT *, count(*) OVER cell AS n_devices, avg(mean_amperage) OVER cell AS fleet_amperage,
       mean_amperage - fleet_amperage AS amperage_gap
FROM curves WINDOW cell AS (PARTITION BY irradiance_from, temperature_from, voltage_from)
"""

# The two-variable regression is fitted in stages: irradiance (sun) is first regressed out of both power and heat.
HEALTHY_POWER_MODEL = f"""
WITH {_HEALTHY_CTE},
on_sun AS (
    SELECT regr_intercept(power, sun) AS p0, regr_slope(power, sun) AS p1,
           regr_intercept(heat, sun) AS h0, regr_slope(heat, sun) AS h1
    FROM healthy HAVING count(DISTINCT sun) > 1 AND count(DISTINCT heat) > 1 AND regr_r2(heat, sun) < 1 - 1e-12
),
fit AS (SELECT p0, p1, h0, h1, regr_slope(power, heat - h1 * sun) AS c FROM healthy, on_sun GROUP BY ALL)
SELECT device_id, reading_day, count(*) AS n_readings, avg(power) AS mean_power_w,
       avg(p0 + p1 * sun + c * (heat - h0 - h1 * sun)) AS expected_power_w,
       if(expected_power_w > 0, mean_power_w / expected_power_w, NULL) AS performance_ratio
FROM daylight, fit GROUP BY device_id, reading_day
"""

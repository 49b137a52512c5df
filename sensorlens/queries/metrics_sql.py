"""DuckDB equivalents of the queries in ``metrics``."""

_ROLLUPS_CTE = """
samples AS (
    SELECT *, date_trunc('minute', make_timestamp(epoch_us(ts))) AS minute_start, metric_value AS v,
           worker_type IN ('Spark_Driver', 'Spark_Executor') AND pool IN ('PreInitCapacity', 'OnDemandCapacity')
               AS of_workers,
           worker_type IS NULL AND pool IS NULL AS of_application,
           of_workers AND metric = 'RunningWorkerCount' AND pool = 'PreInitCapacity' AS preinit,
           of_workers AND metric = 'RunningWorkerCount' AND pool = 'OnDemandCapacity' AS ondemand,
           of_application AND metric = 'IdleWorkerCount' AS idle
    FROM cluster_metrics WHERE application_id IS NOT NULL AND isfinite(metric_value)
),
resources AS (
    SELECT application_id, minute_start, worker_type, pool,
           sum(v) FILTER (metric = 'CPUAllocated') AS cpu_allocated,
           sum(v) FILTER (metric = 'MemoryAllocated') AS memory_allocated,
           sum(v) FILTER (metric = 'StorageAllocated') AS storage_allocated,
           sum(v) FILTER (metric = 'RunningWorkerCount') AS running_workers
    FROM samples WHERE of_workers GROUP BY ALL
    HAVING coalesce(cpu_allocated, memory_allocated, storage_allocated, running_workers) IS NOT NULL
),
totals AS (
    SELECT application_id, minute_start, sum(if(idle, v, 0)) AS idle_workers,
           sum(if(idle OR preinit, v, 0)) AS preinit_workers, sum(if(ondemand, v, 0)) AS ondemand_workers
    FROM samples WHERE idle OR preinit OR ondemand GROUP BY ALL
),
utilization AS (
    SELECT application_id, minute_start, sum(if(preinit, v, 0)) AS running_workers,
           sum(if(idle, v, 0)) AS idle_workers,
           100 * running_workers / nullif(running_workers + idle_workers, 0) AS utilization_pct
    FROM samples WHERE idle OR preinit GROUP BY application_id, minute_start
),
jobs AS (
    SELECT application_id, minute_start,
           sum(v) FILTER (metric = 'SubmittedJobs') AS submitted_jobs,
           sum(v) FILTER (metric = 'PendingJobs') AS pending_jobs,
           sum(v) FILTER (metric = 'ScheduledJobs') AS scheduled_jobs,
           sum(v) FILTER (metric = 'RunningJobs') AS running_jobs,
           sum(v) FILTER (metric = 'SuccessJobs') AS success_jobs,
           sum(v) FILTER (metric = 'FailedJobs') AS failed_jobs,
           sum(v) FILTER (metric = 'CancellingJobs') AS cancelling_jobs,
           sum(v) FILTER (metric = 'CancelledJobs') AS cancelled_jobs
    FROM samples WHERE of_application GROUP BY ALL
    HAVING coalesce(submitted_jobs, pending_jobs, scheduled_jobs, running_jobs, success_jobs, failed_jobs,
                    cancelling_jobs, cancelled_jobs) IS NOT NULL
)"""

WORKER_RESOURCES = f"WITH {_ROLLUPS_CTE} SELECT * FROM resources"

POOL_RESOURCES = f"""
WITH {_ROLLUPS_CTE}
SELECT application_id, minute_start, pool, sum(cpu_allocated) AS cpu_allocated,
       sum(memory_allocated) AS memory_allocated, sum(storage_allocated) AS storage_allocated
FROM resources WHERE coalesce(cpu_allocated, memory_allocated, storage_allocated) IS NOT NULL GROUP BY ALL
"""

WORKER_TOTALS = f"WITH {_ROLLUPS_CTE} SELECT * FROM totals"

WORKER_UTILIZATION = f"WITH {_ROLLUPS_CTE} SELECT * FROM utilization"

JOB_STATE_COUNTS = f"WITH {_ROLLUPS_CTE} SELECT * FROM jobs"

METRICS_SNAPSHOT = f"""
WITH {_ROLLUPS_CTE},
running AS (
    SELECT application_id, minute_start,
           sum(v) FILTER (preinit AND worker_type = 'Spark_Driver') AS preinit_drivers,
           sum(v) FILTER (ondemand AND worker_type = 'Spark_Driver') AS ondemand_drivers,
           sum(v) FILTER (preinit AND worker_type = 'Spark_Executor') AS preinit_executors,
           sum(v) FILTER (ondemand AND worker_type = 'Spark_Executor') AS ondemand_executors
    FROM samples GROUP BY ALL
),
means AS (
    SELECT application_id, minute_start, worker_type, avg(v) AS mean FROM samples WHERE preinit OR idle
    GROUP BY ALL
),
gauge AS (
    SELECT application_id, minute_start,
           100 * sum(if(worker_type IS NULL, 0, mean)) / nullif(sum(mean), 0) AS utilization_pct
    FROM means GROUP BY ALL
)
SELECT application_id, minute_start, preinit_workers, ondemand_workers,
       running.* EXCLUDE (application_id, minute_start), jobs.* EXCLUDE (application_id, minute_start),
       utilization_pct
FROM totals FULL JOIN jobs USING (application_id, minute_start)
LEFT JOIN running USING (application_id, minute_start)
LEFT JOIN gauge USING (application_id, minute_start)
QUALIFY minute_start = max(minute_start) OVER (PARTITION BY application_id)
"""

IDLE_CAPACITY_SPELLS = f"""
WITH {_ROLLUPS_CTE},
idle AS (
    SELECT *, lag(minute_start) OVER (PARTITION BY application_id ORDER BY minute_start)
              IS DISTINCT FROM minute_start - INTERVAL 1 MINUTE AS is_first
    FROM utilization WHERE idle_workers > 0 AND running_workers = 0
),
spells AS (
    SELECT *, max(minute_start) FILTER (is_first) OVER (PARTITION BY application_id ORDER BY minute_start)
              AS spell_start
    FROM idle
)
SELECT application_id, spell_start, max(minute_start) + INTERVAL 1 MINUTE AS spell_end, count(*) AS n_minutes,
       sum(idle_workers) AS idle_worker_minutes
FROM spells GROUP BY ALL
"""

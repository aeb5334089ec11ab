WITH hours AS (
    SELECT date_trunc('hour', created_at) AS dt, count(*) AS attempts, count(*) FILTER (status = 'failed') AS failures
    FROM {{clean_rows}} WHERE status IN ('completed', 'failed') GROUP BY ALL
), rated AS (
    SELECT *, failures / attempts AS failure_rate, (
        SELECT sum(failures) / sum(attempts) FROM hours WHERE dt >= this.dt - INTERVAL 24 HOURS AND dt < this.dt
    ) AS baseline_rate
    FROM hours AS this
)
SELECT *, (failures >= 5 AND failure_rate > 2 * baseline_rate) IS TRUE AS is_spike FROM rated

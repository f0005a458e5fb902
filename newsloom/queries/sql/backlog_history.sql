-- uses: arrivals
WITH moves AS (
    SELECT arrived_at AS moment, true AS enters FROM arrivals
    UNION ALL
    SELECT greatest(arrived_at, processed_at), false FROM arrivals WHERE processed_at IS NOT NULL
), hourly AS (
    SELECT date_trunc('hour', moment AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
           count(*) FILTER (enters) AS arrived, count(*) FILTER (NOT enters) AS enriched
    FROM moves GROUP BY ALL
)
SELECT *, (sum(arrived - enriched) OVER (ORDER BY hour_start))::BIGINT AS backlog FROM hourly

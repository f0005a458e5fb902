-- uses: enriched_articles
WITH latencies AS (
    SELECT (processed_at AT TIME ZONE 'UTC')::DATE AS alert_day,
           (epoch_us(processed_at) - epoch_us(published)) / 1e6 AS latency
    FROM enriched_articles WHERE importance >= 7 AND published IS NOT NULL
)
SELECT alert_day, count(*) AS alerts, count(*) FILTER (latency BETWEEN 0 AND 300) AS on_target,
       count(*) FILTER (latency < 0) AS future_dated,
       list(latency ORDER BY latency)[(50 * count(*) + 99) // 100] AS p50_s,
       list(latency ORDER BY latency)[(95 * count(*) + 99) // 100] AS p95_s,
       max(latency) AS max_s
FROM latencies GROUP BY alert_day

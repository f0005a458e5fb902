-- uses: judged_calls
SELECT model, count(*) AS calls, count(*) FILTER (outcome = 'ok') AS ok_calls,
       count(*) FILTER (outcome = 'invalid') AS invalid_calls,
       count(*) FILTER (outcome = 'quota') AS quota_calls,
       count(*) FILTER (outcome = 'error') AS error_calls,
       avg(latency_ms) FILTER (outcome = 'ok') AS avg_ms,
       (list(latency_ms ORDER BY latency_ms NULLS LAST) FILTER (outcome = 'ok'))
           [(95 * count(latency_ms) FILTER (outcome = 'ok') + 99) // 100] AS p95_ms
FROM judged_calls GROUP BY model

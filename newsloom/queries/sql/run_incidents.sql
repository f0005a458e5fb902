WITH outcomes AS (
    SELECT run_at, bool_or(coalesce(failures, 0) > 0) AS failed FROM cycle_runs GROUP BY ALL
), timeline AS (
    SELECT *, lead(run_at) OVER (ORDER BY run_at) AS next_at,
           min(run_at) FILTER (NOT failed) OVER (ORDER BY run_at DESC) AS next_good
    FROM outcomes
)
SELECT 'failing' AS kind, min(run_at) AS started_at, next_good AS ended_at, count(*) AS cycles
FROM timeline WHERE failed GROUP BY next_good
UNION ALL
SELECT 'stale', run_at, next_at, 0 FROM timeline WHERE next_at >= run_at + INTERVAL 15 MINUTE

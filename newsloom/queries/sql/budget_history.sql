WITH spending AS (
    SELECT *, (run_at AT TIME ZONE 'UTC')::DATE AS run_day,
           sum(ai_calls) OVER (PARTITION BY run_day ORDER BY run_at) AS so_far
    FROM cycle_runs
), marked AS (
    SELECT *, min(run_at) FILTER (so_far >= 200) OVER (PARTITION BY run_day) AS exhausted_at
    FROM spending
)
SELECT run_day, count(*) AS runs, sum(coalesce(ai_calls, 0))::BIGINT AS used,
       sum(coalesce(new_articles, 0))::BIGINT AS new_articles, greatest(200 - used, 0) AS remaining,
       exhausted_at, count(*) FILTER (run_at > exhausted_at) AS starved_runs
FROM marked GROUP BY run_day, exhausted_at

-- uses: enrichment_backlog
SELECT max(run_at) AS last_run,
       (epoch_us(TIMESTAMPTZ '2026-06-28 22:00:00Z') - epoch_us(last_run)) / 6e7 AS age_min,
       if(age_min < 15, 'healthy', 'stale') AS health, count(*) AS cycles,
       sum(coalesce(failures, 0))::BIGINT AS failures,
       (SELECT backlog FROM enrichment_backlog) AS backlog
FROM (SELECT * FROM cycle_runs ORDER BY run_at DESC, failures DESC NULLS LAST LIMIT 288)
HAVING count(*) > 0

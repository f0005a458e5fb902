SELECT coalesce(sum(ai_calls), 0)::BIGINT AS used, greatest(200 - used, 0) AS remaining,
       least(remaining, 10)::INT AS batch_size
FROM cycle_runs WHERE run_at >= TIMESTAMPTZ '2026-06-28 00:00:00Z'

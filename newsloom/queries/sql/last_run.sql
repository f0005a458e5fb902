SELECT max(run_at) AS last_run FROM cycle_runs

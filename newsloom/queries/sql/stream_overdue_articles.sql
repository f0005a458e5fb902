-- uses: arrivals
SELECT article_id, arrived_at, arrived_at + INTERVAL 15 MINUTE AS due_at, processed_at
FROM arrivals
WHERE due_at <= TIMESTAMPTZ '2026-06-28 22:00:00Z' AND coalesce(processed_at > due_at, true)

-- uses: flat_enrichments, enrich_quota_stop, pending_batch
SELECT * FROM flat_enrichments
UNION ALL BY NAME
SELECT * EXCLUDE (status, attempts), TIMESTAMPTZ '2026-06-28 22:00:00Z' AS processed_at
FROM enrich_failover
WHERE article_id IN (SELECT article_id FROM pending_batch)
  AND article_id IN (SELECT article_id FROM enrich_quota_stop WHERE status = 'enriched')

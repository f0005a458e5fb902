-- uses: unenriched_articles, enrich_failover
WITH batched AS (
    SELECT *, (queue_pos + 9) // 10 AS batch_no, ((queue_pos - 1) % 10 + 1)::INT AS batch_pos
    FROM unenriched_articles JOIN enrich_failover USING (article_id)
), marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM batched ahead
        WHERE ahead.batch_no = own.batch_no AND ahead.batch_pos < own.batch_pos
          AND ahead.status = 'quota_exhausted'
    ) AS stopped
    FROM batched own
)
SELECT article_id, batch_no, batch_pos, if(stopped, 'deferred', status) AS status,
       if(stopped, 0, attempts) AS attempts, if(stopped, NULL, model) AS model,
       if(stopped, NULL, importance) AS importance
FROM marked

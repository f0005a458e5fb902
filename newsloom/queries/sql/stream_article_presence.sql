-- uses: silver_normalize
WITH marked AS (
    SELECT article_id, coalesce(fetched_at, ingested_at) AS seen,
           seen > lag(seen) OVER (PARTITION BY article_id ORDER BY seen) + INTERVAL 15 MINUTE
               AS after_gap
    FROM silver_normalize
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY article_id ORDER BY seen) AS session_no
    FROM marked
)
SELECT article_id, min(seen) AS first_seen, max(seen) AS last_seen, count(*) AS deliveries
FROM numbered GROUP BY article_id, session_no

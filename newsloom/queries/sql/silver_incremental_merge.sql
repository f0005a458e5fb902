-- uses: silver_rebuild
WITH loads AS (
    SELECT *, CASE WHEN ingested_at < TIMESTAMPTZ '2026-06-15 00:00:00Z' THEN 1
                   WHEN ingested_at >= TIMESTAMPTZ '2026-06-22 00:00:00Z' THEN 2 ELSE 3 END AS load_no
    FROM bronze_news
)
SELECT * FROM silver_rebuild JOIN (
    SELECT article_id, min(load_no) AS inserted_by,
           arg_min(load_no, ingested_at) > min(load_no) AS replaced
    FROM loads GROUP BY ALL
) USING (article_id)

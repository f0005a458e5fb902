-- uses: gold_metrics
WITH facts AS (
    SELECT (ingested_at AT TIME ZONE 'UTC')::DATE AS ingest_day, source, category, importance,
           reading_time_min
    FROM silver_rebuild JOIN gold_metrics USING (article_id) LEFT JOIN ai_results USING (article_id)
)
SELECT grouping(ingest_day, source, category)::INT AS rolled_up, ingest_day, source, category,
       count(*) AS articles, count(*) FILTER (importance >= 7) AS alerts,
       sum(reading_time_min)::BIGINT AS reading_minutes, avg(importance) AS avg_importance
FROM facts GROUP BY CUBE (ingest_day, source, category) HAVING count(*) > 0

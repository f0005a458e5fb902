-- uses: gold_metrics
SELECT (row_number() OVER (ORDER BY published DESC NULLS LAST, article_id))::INT AS pos,
       article_id, published, title, source_domain AS source, reading_time_min AS min_read, url
FROM gold_metrics QUALIFY pos <= 100

-- uses: silver_rebuild
SELECT * EXCLUDE (ingested_at) RENAME (source AS source_domain),
       length(content_clean) AS article_length,
       1 + length(regexp_replace(content_clean, '[^ ]+', '', 'g')) AS word_count,
       ((word_count + 199) // 200)::INT AS reading_time_min,
       hour(published AT TIME ZONE 'UTC') AS publish_hour
FROM silver_rebuild

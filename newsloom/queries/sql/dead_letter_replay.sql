-- uses: judged_values
SELECT source_topic, source_offset,
       CASE WHEN bad_fields <> '' THEN 'invalid'
            WHEN article_id IN (SELECT article_id FROM bronze_news) THEN 'known'
            ELSE 'recovered' END AS outcome,
       if(bad_fields = '', article_id, NULL) AS article_id,
       if(bad_fields = '', title, NULL) AS title,
       letters
FROM (
    SELECT source_topic, source_offset, min(dead_offset) AS place, count(*) AS letters
    FROM envelopes WHERE source_topic IS NOT NULL AND source_offset IS NOT NULL GROUP BY ALL
) JOIN judged_values USING (place)
WHERE origin = 'dead'

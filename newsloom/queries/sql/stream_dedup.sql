-- uses: checked_records
SELECT DISTINCT ON (article_id) article_id, kafka_offset, trim(title) AS title, url, source,
       published, content.regexp_replace('<[^>]*>', ' ', 'g').trim() AS content_clean
FROM checked_records
WHERE valid AND article_id NOT IN (SELECT article_id FROM bronze_news)
ORDER BY kafka_offset

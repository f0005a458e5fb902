SELECT DISTINCT article_id, processed_at,
       lower(regexp_replace(raw, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS keyword
FROM (SELECT article_id, processed_at, unnest(keywords) AS raw FROM ai_results)
WHERE keyword <> ''

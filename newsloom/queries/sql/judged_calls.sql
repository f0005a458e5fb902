WITH documents AS (
    SELECT *, try_cast(reply AS JSON) AS doc FROM (SELECT DISTINCT * FROM model_replies)
), checked AS (
    SELECT *, CASE WHEN error_text IS NOT NULL THEN NULL WHEN json_type(doc) = 'OBJECT' THEN
        concat_ws(',',
            if((doc ->> 'category') IN ('world', 'politics', 'business', 'tech', 'science', 'health',
                                        'sports', 'entertainment', 'other'), NULL, 'category'),
            if(try_cast(doc ->> 'importance' AS DOUBLE) IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10),
               NULL, 'importance'),
            if(json_array_length(doc, '$.keywords') BETWEEN 1 AND 8
               AND list_distinct(json_type(doc, '$.keywords[*]')) = ['VARCHAR'], NULL, 'keywords'),
            if(json_type(doc, 'reason') = 'VARCHAR', NULL, 'reason'),
            if((doc ->> 'sentiment') IN ('positive', 'neutral', 'negative'), NULL, 'sentiment'),
            if(json_type(doc, 'summary') = 'VARCHAR', NULL, 'summary')
        ) ELSE 'json' END AS bad_fields
    FROM documents
)
SELECT article_id, model, call_no, latency_ms, bad_fields,
       CASE WHEN contains(lower(error_text), 'quota') THEN 'quota'
            WHEN contains(lower(error_text), 'resource_exhausted') THEN 'quota'
            WHEN error_text IS NOT NULL THEN 'error'
            WHEN bad_fields = '' THEN 'ok' ELSE 'invalid' END AS outcome,
       doc ->> 'summary' AS summary, try_cast(doc ->> 'importance' AS INT) AS importance,
       doc ->> 'category' AS category, array_to_string(doc ->> '$.keywords[*]', ', ') AS keywords,
       doc ->> 'sentiment' AS sentiment, doc ->> 'reason' AS reason
FROM checked

-- uses: judged_calls
WITH tries AS (
    SELECT * FROM judged_calls JOIN (
        VALUES (1, 'primary/large', 1), (2, 'fallback/small', 1), (3, 'primary/large', 2)
    ) rota(attempt, model, call_no) USING (model, call_no)
), endings AS (
    SELECT article_id, coalesce(min(attempt) FILTER (outcome = 'ok'), 4) AS ok_at,
           greatest(coalesce(min(attempt) FILTER (outcome = 'quota' AND attempt <> 2), 4),
                    coalesce(min(attempt) FILTER (outcome = 'quota' AND attempt = 2), 4)) AS out_at
    FROM tries GROUP BY ALL
)
SELECT endings.article_id,
       CASE WHEN ok_at < out_at THEN 'enriched' WHEN out_at < 4 THEN 'quota_exhausted'
            ELSE 'failed' END AS status,
       least(ok_at, out_at, 3) AS attempts,
       model, summary, importance, category, keywords, sentiment, reason
FROM endings
LEFT JOIN tries ON tries.article_id = endings.article_id AND attempt = ok_at AND ok_at < out_at

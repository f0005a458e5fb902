WITH answers AS (
    SELECT * FROM feed_responses
    QUALIFY row_number() OVER (PARTITION BY feed_url, polled_at, attempt ORDER BY response_id) = 1
), winners AS (
    SELECT * FROM answers
    WHERE attempt BETWEEN 1 AND 4 AND http_status < 400 AND wait_ms <= 10000
    QUALIFY row_number() OVER (PARTITION BY feed_url, polled_at ORDER BY attempt) = 1
)
SELECT feed_url, polled_at,
       if(attempt IS NULL, 'skipped', 'fetched') AS outcome,
       coalesce(attempt, 4) AS attempts,
       (2 ** (attempts - 1) - 1)::INT AS backoff_s,
       response_id,
       if(attempt IS NULL, NULL, coalesce(octet_length(body), 0)) AS body_bytes
FROM (SELECT DISTINCT feed_url, polled_at FROM feed_responses)
LEFT JOIN winners USING (feed_url, polled_at)

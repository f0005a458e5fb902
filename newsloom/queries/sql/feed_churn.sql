-- uses: article_identity
WITH polls AS (
    SELECT feed_url, fetched_at, count(*) AS entries, list(DISTINCT article_id) AS ids
    FROM parsed_entries JOIN article_identity USING (entry_id) GROUP BY ALL
), compared AS (
    SELECT *, lag(fetched_at) OVER w AS previous_at, coalesce(lag(ids) OVER w, []) AS old_ids
    FROM polls WINDOW w AS (PARTITION BY feed_url ORDER BY fetched_at)
)
SELECT feed_url, fetched_at, previous_at, entries, len(ids) AS articles,
       len(ids) - len(list_intersect(ids, old_ids)) AS added,
       len(old_ids) - len(list_intersect(ids, old_ids)) AS dropped
FROM compared

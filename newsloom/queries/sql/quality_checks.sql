-- uses: gold_metrics
WITH cells AS (
    SELECT 'deliveries' AS layer, unnest(['article_id', 'title', 'url', 'source']) AS column_name,
           unnest([article_id, title, url, source]) AS cell
    FROM silver_normalize
    UNION ALL
    SELECT 'silver', unnest(['article_id', 'title', 'url', 'source']),
           unnest([article_id, title, url, source])
    FROM silver_rebuild
    UNION ALL
    SELECT 'gold', unnest(['article_id', 'reading_time_min']),
           unnest([article_id, reading_time_min::VARCHAR])
    FROM gold_metrics
), counted AS (
    SELECT *, count(*) AS copies FROM cells GROUP BY ALL
), checks(layer, column_name, check_name) AS (
    SELECT unnest(['deliveries', 'silver', 'gold']), 'article_id', 'unique'
    UNION ALL SELECT 'deliveries', unnest(['article_id', 'title', 'url', 'source']), 'not_null'
    UNION ALL SELECT 'silver', unnest(['article_id', 'title', 'url', 'source']), 'not_null'
    UNION ALL SELECT 'gold', unnest(['article_id', 'reading_time_min']), 'not_null'
)
SELECT layer, column_name, check_name, coalesce(sum(copies), 0)::BIGINT AS rows_checked,
       if(check_name = 'unique', count(cell) FILTER (copies > 1),
          coalesce(sum(copies) FILTER (cell IS NULL), 0))::BIGINT AS violations,
       violations = 0 AS passed
FROM checks LEFT JOIN counted USING (layer, column_name)
GROUP BY layer, column_name, check_name

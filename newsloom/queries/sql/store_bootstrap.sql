WITH sizes(table_name, filled_in, row_count) AS (
    SELECT 'bronze', 2, count(*) FROM bronze_news
    UNION ALL SELECT 'enrichments', 2, count(*) FROM ai_results
    UNION ALL SELECT 'runs', 2, count(*) FROM cycle_runs
    UNION ALL SELECT unnest(['silver', 'gold']), 3, count(DISTINCT article_id) FROM bronze_news
)
SELECT phase, table_name, filled_in = 2 OR step = 3 AS present,
       if(step >= filled_in, row_count, 0) AS row_count
FROM (
    SELECT *, unnest(['created', 'loaded', 'refreshed']) AS phase, unnest([1, 2, 3]) AS step
    FROM sizes
)

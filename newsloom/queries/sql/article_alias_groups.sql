-- uses: silver_normalize
WITH RECURSIVE handles AS (
    SELECT article_id, [url] AS handle FROM silver_normalize WHERE url <> ''
    UNION
    SELECT article_id, [source, title] FROM silver_normalize WHERE source <> '' AND title <> ''
), links AS (
    SELECT DISTINCT a.article_id AS here, b.article_id AS there
    FROM handles a JOIN handles b USING (handle)
), reach(article_id, other) AS (
    SELECT article_id, article_id FROM bronze_news
    UNION
    SELECT there, other FROM reach JOIN links ON here = article_id WHERE other < there
)
SELECT article_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       count(model) OVER (PARTITION BY group_id) AS group_enriched
FROM (SELECT article_id, min(other) AS group_id FROM reach GROUP BY ALL)
LEFT JOIN ai_results USING (article_id)

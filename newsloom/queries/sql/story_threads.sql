-- uses: silver_rebuild, article_keywords
WITH RECURSIVE taken AS (
    SELECT article_id, source, importance, epoch_us(coalesce(published, ingested_at)) AS micros
    FROM silver_rebuild JOIN ai_results USING (article_id)
), tagged AS (
    SELECT * FROM taken JOIN article_keywords USING (article_id)
), links AS (
    SELECT a.article_id AS here, b.article_id AS there
    FROM tagged a JOIN tagged b USING (keyword)
    WHERE abs(a.micros - b.micros) <= 86400000000
    GROUP BY ALL HAVING count(*) >= 3
), reach(article_id, other) AS (
    SELECT article_id, article_id FROM taken
    UNION
    SELECT there, other FROM reach JOIN links ON here = article_id WHERE other < there
)
SELECT article_id, story_id, count(*) OVER story AS story_size,
       count(DISTINCT source) OVER story AS story_sources,
       row_number() OVER (story ORDER BY importance DESC, micros, article_id) = 1 AS is_lead
FROM (SELECT article_id, min(other) AS story_id FROM reach GROUP BY ALL)
JOIN taken USING (article_id)
WINDOW story AS (PARTITION BY story_id)

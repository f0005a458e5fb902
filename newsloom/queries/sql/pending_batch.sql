-- uses: unenriched_articles, daily_budget
SELECT * EXCLUDE (published) REPLACE (queue_pos::INT AS queue_pos)
FROM unenriched_articles WHERE queue_pos <= (SELECT batch_size FROM daily_budget)

-- uses: article_keywords
WITH daily AS (
    SELECT (processed_at AT TIME ZONE 'UTC')::DATE AS trend_day, keyword, count(*) AS articles
    FROM article_keywords GROUP BY ALL
), compared AS (
    SELECT today.*, coalesce(eve.articles, 0) AS previous, today.articles - previous AS rise
    FROM daily today
    LEFT JOIN daily eve ON eve.keyword = today.keyword AND eve.trend_day = today.trend_day - 1
)
SELECT trend_day,
       (row_number() OVER (PARTITION BY trend_day ORDER BY rise DESC, articles DESC, keyword))::INT
           AS pos,
       keyword, articles, previous, rise
FROM compared WHERE rise > 0 QUALIFY pos <= 10

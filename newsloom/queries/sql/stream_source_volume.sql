-- uses: checked_records
SELECT source, date_trunc('hour', moment AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS messages, count(DISTINCT article_id) AS articles,
       count(*) FILTER (appended_at > moment + INTERVAL 15 MINUTE) AS late
FROM (SELECT *, coalesce(fetched_at, appended_at) AS moment FROM checked_records WHERE valid)
GROUP BY ALL

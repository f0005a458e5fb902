-- uses: enriched_articles
SELECT article_id, article_id[:12] AS short_id, concat('[', title, '](', url, ')') AS headline,
       coalesce(strftime(published AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M'), '????-??-?? --:--')
           AS published_text,
       format('importance {}/10', importance) AS score_text,
       CASE sentiment WHEN 'positive' THEN '🟢' WHEN 'negative' THEN '🔴' ELSE '⚪' END
           AS sentiment_icon,
       keywords AS keywords_text
FROM enriched_articles WHERE importance >= 7

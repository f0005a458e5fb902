-- uses: silver_rebuild
SELECT article_id, count(DISTINCT nullif(d.url, '')) AS urls,
       count(DISTINCT nullif(d.source, '')) AS sources,
       count(DISTINCT nullif(d.title, '')) AS titles, count(*) AS deliveries,
       kept.url AS kept_url, kept.source AS kept_source,
       count(*) FILTER (d.url <> '' AND d.url IS DISTINCT FROM kept.url) AS hidden
FROM silver_normalize d JOIN silver_rebuild kept USING (article_id)
GROUP BY ALL HAVING urls > 1 OR sources > 1

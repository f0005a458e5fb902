-- uses: published_time
SELECT entry_id,
       sha256(CASE WHEN guid <> '' THEN guid WHEN link <> '' THEN link ELSE concat(
           regexp_extract(feed_url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1)
               .regexp_replace('^www\.', '').regexp_replace('^feeds\.', ''),
           '|', coalesce(link, 'None'),
           '|', strftime(published_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S+00:00')
       ) END) AS article_id,
       CASE WHEN guid <> '' THEN 'guid' WHEN link <> '' THEN 'link' ELSE 'composite' END AS basis
FROM parsed_entries JOIN published_time USING (entry_id)

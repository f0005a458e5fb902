WITH lists AS (
    SELECT producer_id,
           [piece FOR piece IN [regexp_replace(raw, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
                                FOR raw IN string_split(feed_urls, ',')] IF piece <> ''] AS urls
    FROM feed_lists
), listed AS (
    SELECT producer_id, generate_subscripts(urls, 1) - 1 AS list_pos, unnest(urls) AS feed_url
    FROM lists
)
SELECT producer_id, list_pos::INT AS list_pos, feed_url,
       regexp_extract(feed_url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1)
           .regexp_replace('^www\.', '').regexp_replace('^feeds\.', '') AS source
FROM listed

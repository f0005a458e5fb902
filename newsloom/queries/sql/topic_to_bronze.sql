-- uses: checked_records
SELECT kafka_offset, article_id, title, url, source, published, content,
       coalesce(fetched_at, TIMESTAMPTZ '2026-06-28 22:00:00Z') AS fetched_at,
       TIMESTAMPTZ '2026-06-28 22:00:00Z' AS ingested_at
FROM checked_records WHERE valid

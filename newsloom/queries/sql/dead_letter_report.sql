-- uses: envelopes
SELECT (dead_lettered_at AT TIME ZONE 'UTC')::DATE AS letter_day,
       string_split(error, ':')[1] AS error_kind,
       count(*) AS letters,
       count(DISTINCT source_topic || ' ' || source_offset) AS records,
       min(source_offset) AS first_offset, max(source_offset) AS last_offset
FROM envelopes GROUP BY ALL

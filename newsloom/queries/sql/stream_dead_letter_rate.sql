-- uses: checked_records
SELECT to_timestamp((floor(epoch(appended_at) / 300) - back) * 300) AS window_start,
       count(*) AS records, count(*) FILTER (NOT valid) AS invalid,
       invalid / records AS invalid_share
FROM (SELECT appended_at, valid, unnest([0, 1, 2]) AS back FROM checked_records)
GROUP BY window_start

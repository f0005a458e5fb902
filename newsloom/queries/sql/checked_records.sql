-- uses: judged_values
SELECT * EXCLUDE (origin, place), bad_fields = '' AS valid
FROM raw_topic JOIN judged_values ON origin = 'raw' AND place = kafka_offset

-- uses: checked_records
SELECT kafka_offset, if(valid, 'bronze', 'dead') AS destination,
       if(valid, article_id, NULL) AS article_id, 1::BIGINT AS copies
FROM checked_records

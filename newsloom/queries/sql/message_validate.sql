-- uses: checked_records
SELECT kafka_offset, valid, bad_fields FROM checked_records

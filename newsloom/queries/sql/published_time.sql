WITH dates AS (
    SELECT entry_id, unnest(['published', 'updated']) AS field,
           unnest([published, updated]).upper()
               .regexp_replace('^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS text
    FROM parsed_entries
), pieces AS (
    SELECT *, regexp_extract(
        text, '^(?:[A-Z]+, *)?(\d\d? [A-Z]{3} \d{4} \d\d:\d\d(?::\d\d)?) (\S+)$', ['clock', 'zone']
    ) AS rfc
    FROM dates
), zones(name, hours) AS (
    VALUES ('GMT', 0), ('UT', 0), ('UTC', 0), ('Z', 0), ('EDT', -4), ('EST', -5), ('CDT', -5),
           ('CST', -6), ('MDT', -6), ('MST', -7), ('PDT', -7), ('PST', -8)
), moments AS (
    SELECT entry_id, field, CASE
        WHEN text SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_cast(text || ' 00:00:00Z' AS TIMESTAMPTZ)
        WHEN text SIMILAR TO '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'
            THEN try_cast(regexp_replace(text, '\.\d+', '') AS TIMESTAMPTZ)
        ELSE try_strptime(rfc.clock || ' ' || coalesce(printf('%+03d00', hours), rfc.zone),
                          ['%d %b %Y %H:%M:%S %z', '%d %b %Y %H:%M %z'])
    END AS parsed,
    CASE WHEN parsed BETWEEN '0001-01-01 00:00:00Z' AND '9999-12-31 23:59:59Z' THEN parsed END AS moment
    FROM pieces LEFT JOIN zones ON name = rfc.zone
)
SELECT entry_id, arg_min(moment, field) AS published_at,
       coalesce(min(field) FILTER (moment IS NOT NULL), 'none') AS taken_from
FROM moments GROUP BY entry_id

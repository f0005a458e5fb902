WITH newest AS (
    SELECT (row_number() OVER (
        ORDER BY run_at DESC, fetched DESC NULLS LAST, published DESC NULLS LAST,
                 new_articles DESC NULLS LAST, ai_calls DESC NULLS LAST, failures DESC NULLS LAST,
                 duration_s DESC NULLS LAST
    ))::INT AS pos, *
    FROM cycle_runs QUALIFY pos <= 288
)
SELECT pos, (row_number() OVER (ORDER BY pos DESC))::INT AS series_pos, pos <= 20 AS listed,
       * EXCLUDE (pos)
FROM newest

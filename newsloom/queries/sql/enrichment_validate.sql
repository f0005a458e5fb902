-- uses: judged_calls
SELECT article_id, model, call_no, outcome, bad_fields FROM judged_calls

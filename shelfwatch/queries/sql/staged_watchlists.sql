-- uses: staged_scorecards, flag_order
WITH latest AS (
    SELECT * FROM staged_scorecards
    QUALIFY initiated_year = max(initiated_year) OVER (PARTITION BY stage, firm_key)
)
SELECT row_number() OVER (PARTITION BY stage ORDER BY priority, recalls_rolling_3yr DESC, firm_key)
    AS watch_rank, latest.*
FROM latest JOIN flag_order USING (firm_flag)

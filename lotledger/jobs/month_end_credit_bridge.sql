-- Per branch and month, the steps from the credit granted by its memos to the net amount booked in it.
WITH granted AS (
    SELECT
        gl_cmp_key, in_brnch_key, ar_dbcrm_key, gl_acct_key,
        date_trunc('month', tran_date_key AT TIME ZONE 'UTC')::DATE AS granted_in, coalesce(sum(net), 0) AS credit
    FROM allocated_lines JOIN credit_headers USING (gl_cmp_key, in_brnch_key, ar_dbcrm_key)
    GROUP BY ALL
), posted AS (
    SELECT
        granted.*,
        date_trunc('month', gl_interface_date AT TIME ZONE 'UTC')::DATE AS booked_in,
        coalesce(gl_interface_dbamt, 0) - coalesce(gl_interface_cramt, 0) AS amount
    FROM granted
    JOIN (SELECT DISTINCT * FROM memo_postings) USING (gl_cmp_key, in_brnch_key, ar_dbcrm_key, gl_acct_key)
), steps (gl_cmp_key, in_brnch_key, month, step, amount) AS (
    SELECT gl_cmp_key, in_brnch_key, granted_in, 'memo_credit', credit::DECIMAL(28, 4) FROM granted
    UNION ALL
    SELECT
        gl_cmp_key, in_brnch_key, granted_in,
        CASE
            WHEN amount IS NULL THEN 'not_booked'
            WHEN abs(amount - credit::DECIMAL(28, 4)) < 0.005 * abs(amount) THEN 'small_gaps'
            ELSE 'large_gaps'
        END,
        coalesce(amount, 0) - credit::DECIMAL(28, 4)
    FROM granted
    LEFT JOIN (SELECT gl_cmp_key, in_brnch_key, ar_dbcrm_key, gl_acct_key, sum(amount) AS amount FROM posted GROUP BY ALL)
        USING (gl_cmp_key, in_brnch_key, ar_dbcrm_key, gl_acct_key)
    UNION ALL
    SELECT gl_cmp_key, in_brnch_key, unnest([granted_in, booked_in]), unnest(['moved_out', 'moved_in']), amount
    FROM posted
    WHERE granted_in IS DISTINCT FROM booked_in
    UNION ALL
    SELECT gl_cmp_key, in_brnch_key, booked_in, 'ledger_net', amount FROM posted
)
SELECT
    gl_cmp_key, in_brnch_key, month,
    sum(if(step = 'memo_credit', amount, 0))::DECIMAL(28, 2) AS memo_credit,
    sum(if(step = 'not_booked', amount, 0))::DECIMAL(28, 4) AS not_booked,
    sum(if(step = 'small_gaps', amount, 0))::DECIMAL(28, 4) AS small_gaps,
    sum(if(step = 'large_gaps', amount, 0))::DECIMAL(28, 4) AS large_gaps,
    sum(if(step = 'moved_out', amount, 0))::DECIMAL(28, 4) AS moved_out,
    sum(if(step = 'moved_in', amount, 0))::DECIMAL(28, 4) AS moved_in,
    sum(if(step = 'ledger_net', amount, 0))::DECIMAL(28, 4) AS ledger_net
FROM steps
GROUP BY ALL

-- The bookings of a memo's receivables that repeat an earlier one, after reversals have cancelled theirs.
WITH both_ledgers AS (
    SELECT * FROM clean_gl_interface_tbl
    UNION
    SELECT * FROM clean_gl_supplement_tbl ANTI JOIN gl_interface_tbl USING (gl_subpost_key, gl_interface_seqno)
), bookings AS (
    SELECT
        gl_cmp_key, gl_interface_entid AS in_brnch_key, gl_interface_docno AS ar_dbcrm_key, gl_tran_key,
        sum(coalesce(gl_interface_cramt, 0) - coalesce(gl_interface_dbamt, 0))::DECIMAL(28, 4) AS amount,
        min(gl_interface_crtdt) AS entered_at
    FROM both_ledgers
    WHERE gl_interface_srce = 'AR' AND gl_interface_docty = 'C' AND gl_acct_key LIKE '12%'
        AND COLUMNS(['gl_cmp_key', 'gl_interface_entid', 'gl_interface_docno', 'gl_tran_key']) IS NOT NULL
    GROUP BY ALL
    HAVING amount <> 0
), turns AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY gl_cmp_key, in_brnch_key, ar_dbcrm_key, amount ORDER BY entered_at NULLS FIRST, gl_tran_key
        ) AS turn
    FROM bookings
)
SELECT
    gl_cmp_key, in_brnch_key, ar_dbcrm_key, gl_tran_key, amount, entered_at,
    first_value(gl_tran_key) OVER alike AS original_tran_key,
    first_value(entered_at) OVER alike AS original_entered_at
FROM turns
ANTI JOIN (SELECT * REPLACE (-amount AS amount) FROM turns) USING (gl_cmp_key, in_brnch_key, ar_dbcrm_key, amount, turn)
WINDOW alike AS (
    PARTITION BY gl_cmp_key, in_brnch_key, ar_dbcrm_key, abs(amount) ORDER BY entered_at NULLS FIRST, gl_tran_key
)
QUALIFY row_number() OVER alike > 1

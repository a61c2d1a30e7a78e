-- The k-th debit and the k-th credit of one amount on one account of a credit memo.
WITH turns AS (
    SELECT
        *,
        abs(debit - credit)::DECIMAL(18, 4) AS amount,
        row_number() OVER (
            PARTITION BY gl_cmp_key, in_brnch_key, ar_dbcrm_key, gl_acct_key, debit - credit
            ORDER BY gl_interface_crtdt NULLS FIRST, gl_subpost_key, gl_interface_seqno
        ) AS turn
    FROM (SELECT DISTINCT * FROM memo_postings)
)
SELECT
    up.gl_subpost_key AS debit_subpost_key, up.gl_interface_seqno AS debit_seqno,
    down.gl_subpost_key AS credit_subpost_key, down.gl_interface_seqno AS credit_seqno,
    gl_acct_key, amount
FROM turns AS up
JOIN turns AS down USING (gl_cmp_key, in_brnch_key, ar_dbcrm_key, gl_acct_key, amount, turn)
WHERE up.debit > up.credit AND down.debit < down.credit

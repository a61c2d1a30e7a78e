-- Each credit memo's total against its receivables postings.
SELECT
    gl_cmp_key, in_brnch_key, ar_dbcrm_key,
    ar_dbcrm_amt::DECIMAL(18, 4) AS memo_amount,
    ledger_amount,
    (ledger_amount - memo_amount)::DECIMAL(28, 4) AS difference,
    CASE
        WHEN has_header IS NULL THEN 'no_header'
        WHEN ledger_amount IS NULL THEN 'not_posted'
        WHEN memo_amount IS NULL THEN 'no_amount'
        WHEN difference = 0 THEN 'equal'
        WHEN abs(difference) < 0.005 * abs(ledger_amount) THEN 'close'
        ELSE 'differs'
    END AS status
FROM (SELECT *, true AS has_header FROM credit_headers)
FULL JOIN (
    SELECT gl_cmp_key, in_brnch_key, ar_dbcrm_key, sum(credit - debit)::DECIMAL(28, 4) AS ledger_amount
    FROM (SELECT DISTINCT * FROM memo_postings WHERE gl_acct_key LIKE '12%')
    GROUP BY ALL
) USING (gl_cmp_key, in_brnch_key, ar_dbcrm_key)

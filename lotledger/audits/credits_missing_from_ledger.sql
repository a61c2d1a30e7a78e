-- Allocated credits, per memo and account, for which the ledger has no posting on that account.
SELECT
    gl_cmp_key, in_brnch_key, ar_dbcrm_key, gl_acct_key,
    count(*) AS line_count,
    sum(net)::DECIMAL(18, 2) AS expected_amount,
    posted IS NOT NULL AS memo_posted
FROM allocated_lines
LEFT JOIN (SELECT DISTINCT gl_cmp_key, in_brnch_key, ar_dbcrm_key, true AS posted FROM memo_postings)
    USING (gl_cmp_key, in_brnch_key, ar_dbcrm_key)
ANTI JOIN memo_postings USING (gl_cmp_key, in_brnch_key, ar_dbcrm_key, gl_acct_key)
GROUP BY ALL

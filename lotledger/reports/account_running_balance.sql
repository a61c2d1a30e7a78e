-- Every ledger line with its account's balance after it.
SELECT
    gl_subpost_key, gl_interface_seqno, gl_cmp_key, gl_acct_key,
    (debit - credit)::DECIMAL(18, 4) AS net_amount,
    (sum(debit - credit) OVER so_far)::DECIMAL(28, 4) AS running_balance
FROM ledger_lines
WINDOW so_far AS (
    PARTITION BY gl_cmp_key, gl_acct_key
    ORDER BY gl_interface_date NULLS FIRST, gl_subpost_key, gl_interface_seqno
)

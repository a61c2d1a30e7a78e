-- Each account's monthly movement and balance.
WITH months AS (
    SELECT
        gl_cmp_key, gl_acct_key,
        date_trunc('month', gl_interface_date AT TIME ZONE 'UTC')::DATE AS month,
        sum(debit)::DECIMAL(28, 4) AS debit_amount,
        sum(credit)::DECIMAL(28, 4) AS credit_amount,
        sum(if(books_memo, debit - credit, 0))::DECIMAL(28, 4) AS memo_net,
        sum(if(type = 3, debit - credit, 0))::DECIMAL(28, 4) AS restock_net
    FROM ledger_lines
    LEFT JOIN (SELECT DISTINCT system_of_record_natural_id, type FROM branch_inventory_gl)
        USING (system_of_record_natural_id)
    WHERE gl_interface_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    gl_cmp_key, gl_acct_key, month,
    (sum(debit_amount - credit_amount) OVER so_far - debit_amount + credit_amount)::DECIMAL(28, 4) AS opening_balance,
    debit_amount, credit_amount, memo_net, restock_net,
    (sum(debit_amount - credit_amount) OVER so_far)::DECIMAL(28, 4) AS closing_balance
FROM months
WINDOW so_far AS (PARTITION BY gl_cmp_key, gl_acct_key ORDER BY month)

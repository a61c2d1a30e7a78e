-- The journals whose debits and credits differ.
SELECT
    gl_tran_key,
    count(*) AS line_count,
    sum(debit)::DECIMAL(28, 4) AS debit_amount,
    sum(credit)::DECIMAL(28, 4) AS credit_amount,
    sum(debit - credit)::DECIMAL(28, 4) AS imbalance,
    min(gl_interface_date) AS first_date
FROM ledger_lines
WHERE gl_tran_key IS NOT NULL
GROUP BY gl_tran_key
HAVING imbalance <> 0

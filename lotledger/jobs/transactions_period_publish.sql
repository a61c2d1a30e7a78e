-- The manifest of the transactions by company and month.
SELECT
    company_number,
    coalesce(strftime(accounting_transaction_datetime AT TIME ZONE 'UTC', '%Y-%m'), 'unknown') AS period,
    count(*) AS transaction_rows,
    count(DISTINCT (subpost_number, accounting_transaction_sequence)) AS ledger_lines,
    sum(if(side = 'debit', accounting_transaction_dollar_amount, 0))::DECIMAL(28, 4) AS debit_amount,
    sum(if(side = 'credit', accounting_transaction_dollar_amount, 0))::DECIMAL(28, 4) AS credit_amount
FROM (SELECT *, accounting_transaction_amount_type_name AS side FROM return_accounting_transactions)
GROUP BY ALL

-- The standard result leaves out the matched ledger lines that pass the variance test.
SELECT * FROM return_accounting_transactions_full WHERE type IN (3, 4, 5)

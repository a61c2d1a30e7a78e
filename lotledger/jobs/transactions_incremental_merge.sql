-- However the ledger is cut into loads, the merged table is the result of one run over all of it.
SELECT * FROM return_accounting_transactions

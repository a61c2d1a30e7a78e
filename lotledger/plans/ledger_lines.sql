-- Every ledger line once.
SELECT DISTINCT * FROM ledger_rows

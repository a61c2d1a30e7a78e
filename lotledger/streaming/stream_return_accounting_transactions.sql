-- Once the feed has been read, the table holds the main job's result on a ledger without repeats.
WITH gl_interface_tbl AS (SELECT DISTINCT * FROM clean_gl_interface_tbl)
SELECT * FROM ($return_accounting_transactions)

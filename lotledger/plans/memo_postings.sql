-- The ledger rows that book a credit memo, repeats included, with that memo's key.
SELECT *, gl_interface_entid AS in_brnch_key, gl_interface_docno AS ar_dbcrm_key
FROM ledger_rows
WHERE books_memo AND gl_cmp_key IS NOT NULL AND gl_interface_entid IS NOT NULL AND gl_interface_docno IS NOT NULL

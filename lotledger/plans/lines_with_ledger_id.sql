-- Return lines with the ledger id of their sales type, which fills in an account mask.
SELECT line.*, coalesce(en_sltyp_glid, '00') AS ledger_id
FROM clean_so_rtdtl_tbl AS line
LEFT JOIN clean_en_code_tbl ON code_list = 'SLTYP' AND code_key = so_dtl_sltyp

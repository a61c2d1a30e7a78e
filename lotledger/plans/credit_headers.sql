-- The headers of credit memos.
SELECT gl_cmp_key, in_brnch_key, ar_dbcrm_key, tran_date_key, comp_date_key, ar_dbcrm_amt
FROM clean_ar_dbcrmhdr_tbl
WHERE ar_dbcrm_type = 'C'

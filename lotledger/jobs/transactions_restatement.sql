-- The rows that differ between a run without the late adjustments and a run with them.
WITH published AS (
    WITH ar_dcmadj_tbl AS (
        SELECT * FROM clean_ar_dcmadj_tbl
        ANTI JOIN (
            SELECT *, in_brnch_key AS so_brnch_key FROM clean_ar_dbcrmhdr_tbl
            WHERE comp_date_key IS NULL OR comp_date_key >= TIMESTAMPTZ '2016-01-01 00:00:00+00'
        ) USING (gl_cmp_key, so_brnch_key, ar_dbcrm_type, ar_dbcrm_key)
    )
    SELECT * FROM ($return_accounting_transactions)
)
SELECT
    change, system_of_record_natural_id, type, gl_acct_key, so_rthdr_key, so_rtdtl_key, product_key,
    gl_row_count, rounded_gl_amount
FROM (
    SELECT 'delete' AS change, * FROM (FROM published EXCEPT ALL FROM return_accounting_transactions)
    UNION ALL
    SELECT 'insert', * FROM (FROM return_accounting_transactions EXCEPT ALL FROM published)
)

-- Each source table's rows before and after staging only what work on memos needs.
SELECT source_table, before.source_rows, after.staged_rows
FROM source_row_counts AS before
JOIN (
    WITH ar_dbcrm_tbl AS (
        SELECT * FROM clean_ar_dbcrm_tbl
        SEMI JOIN clean_ar_dbcrmhdr_tbl USING (gl_cmp_key, in_brnch_key, ar_dbcrm_type, ar_dbcrm_key)
    ), ar_dcmadj_tbl AS (
        SELECT * FROM clean_ar_dcmadj_tbl WHERE ar_dcmadj_keytyp = 1
    ), so_rthdr_tbl AS (
        SELECT * FROM clean_so_rthdr_tbl
        SEMI JOIN so_rtdtl_tbl USING (gl_cmp_key, so_brnch_key, so_rthdr_key)
        WHERE so_rthdr_rtdt > TIMESTAMPTZ '2014-12-31 23:59:59+00'
    ), so_brprd_tbl AS (
        SELECT * FROM clean_so_brprd_tbl
        SEMI JOIN (SELECT *, in_brnch_key AS so_brnch_key FROM ar_dbcrm_tbl)
            USING (gl_cmp_key, so_brnch_key, so_prod_key)
    ), gl_interface_tbl AS (
        SELECT * FROM clean_gl_interface_tbl WHERE gl_interface_srce = 'AR' AND gl_interface_docty IN ('C', 'D')
    )
    SELECT * FROM ($stage_sources)
) AS after USING (source_table)

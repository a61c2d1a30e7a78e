-- The number of rows in each source table.
SELECT 'ar_dbcrmhdr_tbl' AS source_table, count(*) AS source_rows FROM ar_dbcrmhdr_tbl
UNION ALL SELECT 'ar_dbcrm_tbl', count(*) FROM ar_dbcrm_tbl
UNION ALL SELECT 'ar_dcmadj_tbl', count(*) FROM ar_dcmadj_tbl
UNION ALL SELECT 'so_rtdtl_tbl', count(*) FROM so_rtdtl_tbl
UNION ALL SELECT 'so_rthdr_tbl', count(*) FROM so_rthdr_tbl
UNION ALL SELECT 'so_brprd_tbl', count(*) FROM so_brprd_tbl
UNION ALL SELECT 'so_prod_tbl', count(*) FROM so_prod_tbl
UNION ALL SELECT 'so_hdr_tbl', count(*) FROM so_hdr_tbl
UNION ALL SELECT 'so_dtl_tbl', count(*) FROM so_dtl_tbl
UNION ALL SELECT 'gl_interface_tbl', count(*) FROM gl_interface_tbl
UNION ALL SELECT 'en_site_tbl', count(*) FROM en_site_tbl
UNION ALL SELECT 'en_code_tbl', count(*) FROM en_code_tbl

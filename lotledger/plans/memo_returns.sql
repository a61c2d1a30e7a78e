-- One row per allocated memo and return that names it.
SELECT DISTINCT gl_cmp_key, so_brnch_key AS in_brnch_key, ar_dbcrm_key, so_rthdr_key AS naming_return
FROM so_rtdtl_tbl
SEMI JOIN allocated_lines USING (gl_cmp_key, so_brnch_key, ar_dbcrm_key)

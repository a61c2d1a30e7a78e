-- The main job on the returns dated after 2014 alone.
WITH so_rthdr_tbl AS (
    SELECT * FROM so_rthdr_tbl WHERE so_rthdr_rtdt > TIMESTAMPTZ '2014-12-31 23:59:59+00'
), so_rtdtl_tbl AS (
    SELECT * FROM so_rtdtl_tbl SEMI JOIN so_rthdr_tbl USING (gl_cmp_key, so_brnch_key, so_rthdr_key)
)
SELECT * FROM ($return_accounting_transactions)

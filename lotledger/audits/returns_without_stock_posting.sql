-- Return lines of shippable goods that were received but never booked back into inventory.
SELECT
    gl_cmp_key, so_brnch_key, so_rthdr_key, so_rtdtl_key, so_prod_key, so_rtdtl_whstoretu, so_rtdtl_rtfllqty,
    so_rtdtl_crmoamt::DECIMAL(18, 4) AS so_rtdtl_crmoamt
FROM so_rtdtl_tbl
SEMI JOIN (SELECT * FROM so_prod_tbl WHERE so_prod_shipf = 1) USING (gl_cmp_key, so_prod_key)
ANTI JOIN stock_postings USING (gl_cmp_key, so_brnch_key, so_rthdr_key, so_rtdtl_key)
WHERE so_rtdtl_rtfllqty > 0

-- Credit memo details with the return lines tied to them.
SELECT
    2 AS type,
    gl_cmp_key, in_brnch_key, ar_dbcrm_key, ar_dbcrdtl_key,
    detail.so_prod_key AS product_key,
    so_rthdr_key, so_rtdtl_key,
    replace(account_mask, '@@', ledger_id) AS gl_acct_key,
    round(line.so_rtdtl_crmoamt, 2)::DECIMAL(18, 2) AS so_rtdtl_crmoamt,
    adjustment,
    ar_dbcrm_skuqty AS memo_stock_quantity,
    ar_dbcrm_skuuom AS memo_stock_uom_code,
    ar_dbcrm_afill AS memo_fill_quantity,
    en_uom_afill AS memo_fill_uom_code,
    (row_number() OVER by_credit)::INTEGER AS row_count
FROM lines_with_ledger_id AS line
JOIN bookable_details AS detail USING (gl_cmp_key, so_brnch_key, ar_dbcrm_key, ar_dbcrdtl_key)
SEMI JOIN so_rthdr_tbl USING (gl_cmp_key, so_brnch_key, so_rthdr_key)
WINDOW by_credit AS (
    PARTITION BY gl_cmp_key, in_brnch_key, ar_dbcrm_key, ar_dbcrdtl_key
    ORDER BY line.so_rtdtl_crmoamt NULLS FIRST, so_rthdr_key, so_rtdtl_key
)

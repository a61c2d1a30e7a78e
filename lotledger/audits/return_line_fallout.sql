-- The return lines that are not in the allocation, each with the first reason why.
WITH lost AS (
    SELECT
        line.*,
        if(ar_dbcrdtl_key IS NULL, line.so_prod_key, detail.so_prod_key) AS product,
        if(ar_dbcrdtl_key IS NULL, NULL, detail.adjustment IS NOT NULL) AS tie_holds
    FROM so_rtdtl_tbl AS line
    LEFT JOIN adjusted_details AS detail USING (gl_cmp_key, so_brnch_key, ar_dbcrm_key, ar_dbcrdtl_key)
    ANTI JOIN allocated_lines USING (gl_cmp_key, so_brnch_key, so_rthdr_key, so_rtdtl_key)
)
SELECT
    gl_cmp_key, so_brnch_key, so_rthdr_key, so_rtdtl_key,
    CASE
        WHEN ar_dbcrm_key IS NULL THEN 'open'
        WHEN has_memo IS NULL THEN 'no_credit_memo'
        WHEN NOT coalesce(tie_holds, on_memo, false) THEN 'no_detail'
        WHEN tie_holds AND has_header IS NULL THEN 'no_return_header'
        WHEN is_listed IS NULL THEN 'no_product'
        ELSE 'no_masks'
    END AS reason,
    so_rtdtl_crmoamt::DECIMAL(18, 4) AS so_rtdtl_crmoamt
FROM lost
LEFT JOIN (SELECT gl_cmp_key, in_brnch_key AS so_brnch_key, ar_dbcrm_key, true AS has_memo FROM credit_headers)
    USING (gl_cmp_key, so_brnch_key, ar_dbcrm_key)
LEFT JOIN (
    SELECT DISTINCT gl_cmp_key, so_brnch_key, ar_dbcrm_key, so_prod_key AS product, true AS on_memo
    FROM adjusted_details
) USING (gl_cmp_key, so_brnch_key, ar_dbcrm_key, product)
LEFT JOIN (SELECT DISTINCT gl_cmp_key, so_brnch_key, so_rthdr_key, true AS has_header FROM so_rthdr_tbl)
    USING (gl_cmp_key, so_brnch_key, so_rthdr_key)
LEFT JOIN (SELECT DISTINCT gl_cmp_key, so_prod_key AS product, true AS is_listed FROM so_prod_tbl)
    USING (gl_cmp_key, product)

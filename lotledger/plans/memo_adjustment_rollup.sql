-- One row per adjusted memo. A detail's quantities count once for each of its adjustments.
SELECT
    gl_cmp_key, in_brnch_key, ar_dbcrm_type, ar_dbcrm_key,
    coalesce(-sum(ar_dcmadj_examtc), 0)::DECIMAL(18, 4) AS adjustment,
    sum(ar_dbcrm_skuqty)::DECIMAL(22, 3) AS total_memo_stock_quantity,
    sum(ar_dbcrm_afill)::DECIMAL(22, 3) AS total_memo_fill_quantity,
    max(ar_dbcrm_skuuom) AS memo_stock_uom_code,
    max(en_uom_afill) AS memo_fill_uom_code
FROM clean_ar_dbcrm_tbl
JOIN (
    SELECT DISTINCT *, so_brnch_key AS in_brnch_key FROM clean_ar_dcmadj_tbl WHERE ar_dcmadj_keytyp = 1
) USING (gl_cmp_key, in_brnch_key, ar_dbcrm_type, ar_dbcrm_key, ar_dbcrdtl_key)
GROUP BY ALL

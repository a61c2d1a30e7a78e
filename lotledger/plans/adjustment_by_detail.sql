-- The amount to spread for each credit memo detail. Equal amounts on one detail count once.
SELECT
    gl_cmp_key, so_brnch_key, ar_dbcrm_key, ar_dbcrdtl_key,
    coalesce(-sum(DISTINCT ar_dcmadj_examtc), 0)::DECIMAL(18, 4) AS adjustment
FROM clean_ar_dcmadj_tbl
WHERE ar_dbcrm_type = 'C' AND ar_dcmadj_keytyp = 1
GROUP BY ALL

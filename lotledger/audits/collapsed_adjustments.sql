-- The equal adjustment rows that count only once, and what their detail loses by that.
SELECT
    gl_cmp_key, so_brnch_key, ar_dbcrm_key, ar_dbcrdtl_key,
    ar_dcmadj_examtc::DECIMAL(18, 4) AS ar_dcmadj_examtc,
    count(*) AS copies,
    (min(ar_dcmadj_examtc) - sum(ar_dcmadj_examtc))::DECIMAL(28, 4) AS ignored_adjustment
FROM clean_ar_dcmadj_tbl
WHERE ar_dbcrm_type = 'C' AND ar_dcmadj_keytyp = 1 AND ar_dcmadj_examtc IS NOT NULL
GROUP BY ALL
HAVING copies > 1

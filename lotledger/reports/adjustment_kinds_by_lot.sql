-- Every kind of adjustment spread over tied lines; see allocate_adjustment.sql for the division.
WITH kinds AS (
    SELECT
        gl_cmp_key, so_brnch_key, ar_dbcrm_key, ar_dbcrdtl_key, ar_dcmadj_keytyp,
        coalesce(-sum(DISTINCT ar_dcmadj_examtc), 0)::DECIMAL(18, 4) AS adjustment
    FROM clean_ar_dcmadj_tbl
    WHERE ar_dbcrm_type = 'C' AND ar_dcmadj_keytyp IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT
        gl_cmp_key, so_brnch_key, so_rthdr_key, so_rtdtl_key, ar_dcmadj_keytyp, ar_dbcrm_key, ar_dbcrdtl_key,
        adjustment,
        round(
            (adjustment::DECIMAL(38, 4) * 10000)::HUGEINT
            * (coalesce(nullif(round(so_rtdtl_crmoamt, 2), 0), 1) * 100)::HUGEINT
            // (coalesce(nullif(sum(round(so_rtdtl_crmoamt, 2)) OVER kind, 0), 1) * 1000)::HUGEINT * 0.001,
            2
        ) AS share,
        row_number() OVER (kind ORDER BY so_rtdtl_crmoamt DESC, so_rthdr_key DESC, so_rtdtl_key DESC) AS place
    FROM clean_so_rtdtl_tbl
    JOIN kinds USING (gl_cmp_key, so_brnch_key, ar_dbcrm_key, ar_dbcrdtl_key)
    WHERE so_rtdtl_crmoamt IS NOT NULL AND coalesce(ar_dbcrm_type, 'C') = 'C'
    WINDOW kind AS (PARTITION BY gl_cmp_key, so_brnch_key, ar_dbcrm_key, ar_dbcrdtl_key, ar_dcmadj_keytyp)
)
SELECT
    * EXCLUDE (share, place),
    (share + if(place = 1, round(adjustment, 2) - sum(share) OVER kind, 0))::DECIMAL(18, 2) AS allocated_adjustment
FROM shares
WINDOW kind AS (PARTITION BY gl_cmp_key, so_brnch_key, ar_dbcrm_key, ar_dbcrdtl_key, ar_dcmadj_keytyp)

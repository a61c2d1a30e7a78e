-- Each credit memo's charges spread over its credited return lines; see allocate_adjustment.sql for the division.
WITH charges AS (
    SELECT gl_cmp_key, in_brnch_key, ar_dbcrm_key, sum(debit - credit)::DECIMAL(18, 4) AS memo_charge
    FROM (SELECT DISTINCT * FROM memo_postings SEMI JOIN branch_unmatched_gl USING (system_of_record_natural_id))
    WHERE coalesce(gl_acct_key, '') NOT LIKE '12%'
    GROUP BY ALL
), shares AS (
    SELECT
        gl_cmp_key, in_brnch_key, ar_dbcrm_key, so_rthdr_key, so_rtdtl_key, so_rtdtl_crmoamt, memo_charge,
        round(
            (memo_charge::DECIMAL(38, 4) * 10000)::HUGEINT
            * (coalesce(nullif(so_rtdtl_crmoamt, 0), 1) * 100)::HUGEINT
            // (coalesce(nullif(sum(so_rtdtl_crmoamt) OVER memo, 0), 1) * 1000)::HUGEINT * 0.001,
            2
        ) AS share,
        row_number() OVER (memo ORDER BY so_rtdtl_crmoamt DESC, so_rthdr_key DESC, so_rtdtl_key DESC) AS place
    FROM round_allocation
    JOIN charges USING (gl_cmp_key, in_brnch_key, ar_dbcrm_key)
    WHERE so_rtdtl_crmoamt IS NOT NULL
    WINDOW memo AS (PARTITION BY gl_cmp_key, in_brnch_key, ar_dbcrm_key)
)
SELECT
    * EXCLUDE (share, place),
    (share + if(place = 1, round(memo_charge, 2) - sum(share) OVER memo, 0))::DECIMAL(18, 2) AS allocated_charge
FROM shares
WINDOW memo AS (PARTITION BY gl_cmp_key, in_brnch_key, ar_dbcrm_key)

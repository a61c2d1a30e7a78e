-- Lots of one order line that were credited on more than one return.
SELECT
    gl_cmp_key, so_brnch_key, so_hdr_key, so_dtl_key, in_lot_key,
    count(DISTINCT so_rthdr_key) AS return_count,
    count(DISTINCT ar_dbcrm_key) AS memo_count,
    sum(so_rtdtl_crmoamt)::DECIMAL(28, 4) AS total_credit,
    first_return,
    (sum(so_rtdtl_crmoamt) FILTER (so_rthdr_key > first_return))::DECIMAL(28, 4) AS later_credit
FROM (
    SELECT *, min(so_rthdr_key) OVER lot AS first_return
    FROM clean_so_rtdtl_tbl
    WHERE so_rtdtl_crmoamt > 0 AND in_lot_key <> '' AND coalesce(ar_dbcrm_type, 'C') = 'C'
        AND ar_dbcrm_key IS NOT NULL AND so_hdr_key IS NOT NULL AND so_dtl_key IS NOT NULL
    WINDOW lot AS (PARTITION BY gl_cmp_key, so_brnch_key, so_hdr_key, so_dtl_key, in_lot_key)
)
GROUP BY ALL
HAVING return_count > 1

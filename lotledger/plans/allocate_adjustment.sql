-- Every credit line with its share of its group's adjustment. The division is done on integers,
-- in tenths of a cent and cut off, which decides the rounding to cents exactly.
WITH totalled AS (
    SELECT
        *,
        (sum(so_rtdtl_crmoamt) OVER sharing)::DECIMAL(18, 2) AS total_credit,
        max(row_count) OVER sharing AS max_row_count
    FROM (SELECT * FROM memo_with_rma_tie UNION ALL BY NAME SELECT * FROM memo_without_rma_tie)
    WINDOW sharing AS (PARTITION BY gl_cmp_key, in_brnch_key, ar_dbcrm_key, ar_dbcrdtl_key, product_key)
)
SELECT
    *,
    round(
        (adjustment::DECIMAL(38, 4) * 10000)::HUGEINT
        * (if(so_rtdtl_crmoamt = 0, 1, so_rtdtl_crmoamt) * 100)::HUGEINT
        // (if(total_credit = 0, 1, total_credit) * 1000)::HUGEINT * 0.001,
        2
    )::DECIMAL(18, 2) AS allocated_adjustment
FROM totalled

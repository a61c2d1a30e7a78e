-- The allocation with each group's leftover cents put on its highest credit.
SELECT
    * REPLACE (row_count::BIGINT AS row_count, max_row_count::BIGINT AS max_row_count),
    (
        allocated_adjustment
        + if(row_count = max_row_count, round(adjustment, 2) - sum(allocated_adjustment) OVER sharing, 0)
    )::DECIMAL(18, 2) AS rounded_allocated_adjustment
FROM allocate_adjustment
WINDOW sharing AS (PARTITION BY gl_cmp_key, in_brnch_key, ar_dbcrm_key, ar_dbcrdtl_key, product_key)

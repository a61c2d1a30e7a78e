-- The products of credit memos that have untied lines, each with its untied lines or with none.
WITH untied AS (
    SELECT * FROM lines_with_ledger_id WHERE ar_dbcrdtl_key IS NULL
), product AS (
    SELECT
        gl_cmp_key, so_brnch_key, ar_dbcrm_key, so_prod_key, account_mask,
        sum(adjustment)::DECIMAL(18, 4) AS adjustment
    FROM bookable_details
    SEMI JOIN untied USING (gl_cmp_key, so_brnch_key, ar_dbcrm_key)
    GROUP BY ALL
)
SELECT
    1 AS type,
    gl_cmp_key, so_brnch_key AS in_brnch_key, ar_dbcrm_key, so_prod_key AS product_key,
    so_rthdr_key, so_rtdtl_key,
    replace(account_mask, '@@', coalesce(ledger_id, '00')) AS gl_acct_key,
    round(untied.so_rtdtl_crmoamt, 2)::DECIMAL(18, 2) AS so_rtdtl_crmoamt,
    adjustment,
    (row_number() OVER by_credit)::INTEGER AS row_count
FROM product
LEFT JOIN untied USING (gl_cmp_key, so_brnch_key, ar_dbcrm_key, so_prod_key)
WINDOW by_credit AS (
    PARTITION BY gl_cmp_key, so_brnch_key, ar_dbcrm_key, so_prod_key
    ORDER BY untied.so_rtdtl_crmoamt NULLS FIRST, so_rthdr_key, so_rtdtl_key
)

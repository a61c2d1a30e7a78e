-- Every posting of an allocated memo, once per return of the memo and credit line on its account.
SELECT
    system_of_record_natural_id,
    (row_number() OVER by_net)::INTEGER AS gl_row_count,
    gl_cmp_key, in_brnch_key, ar_dbcrm_key, gl_acct_key,
    booked AS accounting_transaction_dollar_amount,
    type, ar_dbcrdtl_key, product_key, so_rthdr_key, so_rtdtl_key, so_rtdtl_crmoamt, rounded_allocated_adjustment,
    memo_stock_quantity, memo_stock_uom_code, memo_fill_quantity, memo_fill_uom_code
FROM memo_postings
JOIN memo_returns USING (gl_cmp_key, in_brnch_key, ar_dbcrm_key)
LEFT JOIN allocated_lines USING (gl_cmp_key, in_brnch_key, ar_dbcrm_key, gl_acct_key)
WINDOW by_net AS (
    PARTITION BY system_of_record_natural_id
    ORDER BY net NULLS FIRST, type, so_rthdr_key NULLS FIRST, so_rtdtl_key NULLS FIRST, product_key
)

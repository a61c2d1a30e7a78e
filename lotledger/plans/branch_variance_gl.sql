-- Type 5: each ledger line that fails the variance test, once, with its largest return line.
SELECT
    system_of_record_natural_id, gl_row_count,
    5 AS type,
    gl_cmp_key AS return_company, in_brnch_key AS return_branch, so_rthdr_key, so_rtdtl_key, product_key,
    memo_stock_quantity, memo_stock_uom_code, memo_fill_quantity, memo_fill_uom_code,
    accounting_transaction_dollar_amount AS rounded_gl_amount
FROM match_gl_to_returns
JOIN variance_failures USING (system_of_record_natural_id)
WHERE gl_row_count = max_gl_row_count

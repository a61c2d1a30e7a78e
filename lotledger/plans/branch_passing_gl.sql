-- Types 1 and 2: the ledger lines that pass the variance test, broken out by return line.
SELECT
    system_of_record_natural_id, gl_row_count, type,
    gl_cmp_key AS return_company, in_brnch_key AS return_branch, so_rthdr_key, so_rtdtl_key, product_key,
    memo_stock_quantity, memo_stock_uom_code, memo_fill_quantity, memo_fill_uom_code,
    so_rtdtl_crmoamt, rounded_allocated_adjustment,
    coalesce(
        so_rtdtl_crmoamt + rounded_allocated_adjustment
        + if(gl_row_count = max_gl_row_count, coalesce(difference, 0), 0),
        accounting_transaction_dollar_amount
    )::DECIMAL(18, 4) AS rounded_gl_amount
FROM match_gl_to_returns
JOIN assessed_lines USING (system_of_record_natural_id, gl_cmp_key, in_brnch_key)
ANTI JOIN variance_failures USING (system_of_record_natural_id)

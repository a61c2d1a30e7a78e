-- Type 3: every inventory ledger row for returned stock, with the return line that it names.
SELECT
    system_of_record_natural_id,
    3 AS type,
    gl_cmp_key AS return_company, so_brnch_key AS return_branch, so_rthdr_key, so_rtdtl_key,
    so_prod_key AS product_key,
    so_rtdtl_crmoamt::DECIMAL(18, 4) AS so_rtdtl_crmoamt,
    booked AS accounting_transaction_dollar_amount
FROM stock_postings
JOIN so_rtdtl_tbl USING (gl_cmp_key, so_brnch_key, so_rthdr_key, so_rtdtl_key)

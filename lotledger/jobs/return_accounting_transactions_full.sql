-- The rows of all four branches that book an amount, described by their entry and their return line.
WITH branch AS (
    SELECT * EXCLUDE (accounting_transaction_dollar_amount) FROM branch_inventory_gl
    UNION ALL BY NAME
    SELECT system_of_record_natural_id, gl_row_count, type, rounded_gl_amount FROM branch_unmatched_gl
    UNION ALL BY NAME
    SELECT * FROM branch_variance_gl
    UNION ALL BY NAME
    SELECT * FROM branch_passing_gl
), line AS (
    SELECT * RENAME (gl_cmp_key AS return_company, so_brnch_key AS return_branch) FROM return_line_attributes
)
SELECT
    system_of_record_natural_id || '_' || coalesce(so_rtdtl_key, 0) AS system_of_record_natural_id,
    company_number,
    accounting_transaction_datetime,
    coalesce(if(type = 5, NULL, so_resn_code), 'Unspecific') AS so_resn_code,
    source_code,
    document_type_name,
    branch_number,
    accounting_transaction_sequence,
    coalesce(so_rtdtl_key, 0) AS so_rtdtl_key,
    coalesce(so_rthdr_key, 0) AS so_rthdr_key,
    coalesce(return_order_quantity, 0)::DECIMAL(12, 3) AS return_order_quantity,
    coalesce(order_uom_code, '0') AS order_uom_code,
    coalesce(return_stock_order_quantity, 0)::DECIMAL(12, 3) AS return_stock_order_quantity,
    coalesce(order_stock_uom_code, '0') AS order_stock_uom_code,
    coalesce(return_order_fill_quantity, 0)::DECIMAL(12, 3) AS return_order_fill_quantity,
    coalesce(order_fill_uom_code, '0') AS order_fill_uom_code,
    coalesce(memo_stock_quantity, 0)::DECIMAL(12, 3) AS memo_stock_quantity,
    coalesce(memo_stock_uom_code, '0') AS memo_stock_uom_code,
    coalesce(memo_fill_quantity, 0)::DECIMAL(12, 3) AS memo_fill_quantity,
    coalesce(memo_fill_uom_code, '0') AS memo_fill_uom_code,
    coalesce(sales_type_code, 'Unspecific') AS sales_type_code,
    coalesce(billing_customer_code, 0) AS billing_customer_code,
    coalesce(product_key, 0) AS product_key,
    coalesce(so_dtl_shpws, 0) AS so_dtl_shpws,
    coalesce(so_rtdtl_whstoretu, 0) AS so_rtdtl_whstoretu,
    coalesce(sales_order_number, 0) AS sales_order_number,
    coalesce(sales_order_detail_sequence, 0) AS sales_order_detail_sequence,
    type,
    company_number AS gl_cmp_key,
    gl_acct_key,
    accounting_transaction_amount_type_name,
    accounting_transaction_detail_description,
    source_entry_datetime,
    accounting_transaction_dollar_amount,
    posted_flag,
    update_user_id,
    transaction_group_number,
    subpost_number,
    so_rtdtl_crmoamt::DECIMAL(18, 4) AS so_rtdtl_crmoamt,
    rounded_allocated_adjustment,
    document_type_code,
    source_name,
    gl_row_count,
    rounded_gl_amount,
    ordering_customer_id,
    receiving_customer_id
FROM branch
JOIN (SELECT DISTINCT * FROM ledger_entries) USING (system_of_record_natural_id)
LEFT JOIN line USING (return_company, return_branch, so_rthdr_key, so_rtdtl_key)
WHERE accounting_transaction_dollar_amount <> 0

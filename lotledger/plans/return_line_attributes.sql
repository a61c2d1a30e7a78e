-- Each return line with its quantities, units, order, warehouses and three customers.
SELECT
    gl_cmp_key, so_brnch_key, so_rthdr_key, so_rtdtl_key, so_resn_code, so_rtdtl_whstoretu,
    so_dtl_sltyp AS sales_type_code,
    so_rtdtl_rmaqty AS return_order_quantity,
    so_rtdtl_rmauom AS order_uom_code,
    so_rtdtl_skuqty AS return_stock_order_quantity,
    if(so_rtdtl_skuuom = '', in_prod_uom, so_rtdtl_skuuom) AS order_stock_uom_code,
    so_rtdtl_rtfllqty AS return_order_fill_quantity,
    en_uom_filluom AS order_fill_uom_code,
    payer.en_cust_key AS billing_customer_code,
    sale.en_cust_key AS ordering_customer_id,
    receiver.en_cust_key AS receiving_customer_id,
    so_dtl_shpws, sales_order_number, sales_order_detail_sequence
FROM clean_so_rtdtl_tbl
LEFT JOIN (
    SELECT item.*, item.so_dtl_key AS sales_order_detail_sequence, head.so_hdr_key AS sales_order_number, en_cust_key
    FROM clean_so_dtl_tbl AS item
    LEFT JOIN so_hdr_tbl AS head USING (gl_cmp_key, so_brnch_key, so_hdr_key)
) AS sale USING (gl_cmp_key, so_brnch_key, so_hdr_key, so_dtl_key)
LEFT JOIN (
    SELECT DISTINCT gl_cmp_key, so_brnch_key, so_rthdr_key, ar_bill_key FROM so_rthdr_tbl
) USING (gl_cmp_key, so_brnch_key, so_rthdr_key)
LEFT JOIN clean_en_site_tbl AS payer ON payer.site_role = 'BILL' AND payer.en_site_key = ar_bill_key
LEFT JOIN clean_en_site_tbl AS receiver ON receiver.site_role = 'SHIP' AND receiver.en_site_key = ar_ship_key

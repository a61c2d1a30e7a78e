-- How much stock shipped from each warehouse came back to each warehouse.
SELECT
    gl_cmp_key,
    coalesce(so_dtl_shpws, 0) AS so_dtl_shpws,
    coalesce(line.so_rtdtl_whstoretu, 0) AS so_rtdtl_whstoretu,
    coalesce(order_stock_uom_code, '0') AS stock_unit,
    count(*) AS line_count,
    coalesce(sum(so_rtdtl_skuqty), 0)::DECIMAL(22, 3) AS stock_quantity,
    coalesce(sum(so_rtdtl_crmoamt), 0)::DECIMAL(28, 4) AS credit_amount
FROM so_rtdtl_tbl AS line
JOIN return_line_attributes USING (gl_cmp_key, so_brnch_key, so_rthdr_key, so_rtdtl_key)
GROUP BY ALL

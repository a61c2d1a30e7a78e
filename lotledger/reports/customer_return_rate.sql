-- The share of each customer's order lines that came back.
SELECT
    gl_cmp_key,
    coalesce(en_cust_key, 0) AS customer_key,
    count(DISTINCT (so_brnch_key, so_hdr_key, so_dtl_key)) AS order_lines,
    count(DISTINCT (so_brnch_key, so_hdr_key, so_dtl_key)) FILTER (so_rtdtl_key IS NOT NULL) AS returned_lines,
    returned_lines / order_lines AS return_rate,
    coalesce(sum(so_rtdtl_crmoamt), 0)::DECIMAL(28, 4) AS credit_amount
FROM so_dtl_tbl
LEFT JOIN so_hdr_tbl USING (gl_cmp_key, so_brnch_key, so_hdr_key)
LEFT JOIN so_rtdtl_tbl USING (gl_cmp_key, so_brnch_key, so_hdr_key, so_dtl_key)
GROUP BY 1, 2

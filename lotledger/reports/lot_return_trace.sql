-- Per production lot: how many returned it, when, and at what net credit.
SELECT
    so_prod_key, in_lot_key,
    count(*) AS line_count,
    count(DISTINCT (gl_cmp_key, so_brnch_key, so_rthdr_key)) AS return_count,
    count(DISTINCT en_cust_key) AS customer_count,
    min(so_rthdr_rtdt) AS first_return,
    max(so_rthdr_rtdt) AS last_return,
    coalesce(sum(net), 0)::DECIMAL(28, 2) AS net_credit
FROM dated_lines
LEFT JOIN allocated_lines USING (gl_cmp_key, so_brnch_key, so_rthdr_key, so_rtdtl_key)
WHERE so_prod_key IS NOT NULL AND in_lot_key <> ''
GROUP BY ALL

-- Each return line with the totals of the inventory postings that name it.
SELECT
    gl_cmp_key, so_brnch_key, so_rthdr_key, so_rtdtl_key,
    count(gl_subpost_key) AS posting_count,
    coalesce(sum(debit), 0)::DECIMAL(28, 4) AS debit_amount,
    coalesce(sum(credit), 0)::DECIMAL(28, 4) AS credit_amount,
    max(gl_interface_crtdt) AS last_entry
FROM so_rtdtl_tbl
LEFT JOIN (SELECT DISTINCT * FROM stock_postings) USING (gl_cmp_key, so_brnch_key, so_rthdr_key, so_rtdtl_key)
GROUP BY ALL

-- Credit memo details whose stock quantity differs from that of the return lines tied to them.
SELECT
    gl_cmp_key, in_brnch_key, ar_dbcrm_key, ar_dbcrdtl_key,
    count(*) AS line_count,
    ar_dbcrm_skuqty AS memo_quantity,
    sum(so_rtdtl_skuqty)::DECIMAL(22, 3) AS returned_quantity,
    (min(ar_dbcrm_skuqty) - sum(so_rtdtl_skuqty))::DECIMAL(22, 3) AS excess_quantity
FROM adjusted_details
JOIN clean_so_rtdtl_tbl AS line USING (gl_cmp_key, so_brnch_key, ar_dbcrm_key, ar_dbcrdtl_key)
WHERE coalesce(line.ar_dbcrm_type, 'C') = 'C'
GROUP BY ALL
HAVING excess_quantity <> 0

-- The part of a return that one credit memo settles, or that none does yet.
SELECT
    gl_cmp_key, so_brnch_key, so_rthdr_key, ar_dbcrm_key, returned_on,
    (tran_date_key AT TIME ZONE 'UTC')::DATE AS credited_on,
    coalesce(sum(so_rtdtl_crmoamt), 0) AS credit
FROM dated_lines
LEFT JOIN (SELECT *, in_brnch_key AS so_brnch_key FROM credit_headers) USING (gl_cmp_key, so_brnch_key, ar_dbcrm_key)
WHERE coalesce(ar_dbcrm_type, 'C') = 'C'
GROUP BY ALL

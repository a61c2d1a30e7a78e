-- Return lines with the date and the customer of their header, or nulls if it is missing.
SELECT *, (so_rthdr_rtdt AT TIME ZONE 'UTC')::DATE AS returned_on
FROM clean_so_rtdtl_tbl
LEFT JOIN (SELECT DISTINCT gl_cmp_key, so_brnch_key, so_rthdr_key, so_rthdr_rtdt, en_cust_key FROM so_rthdr_tbl)
    USING (gl_cmp_key, so_brnch_key, so_rthdr_key)

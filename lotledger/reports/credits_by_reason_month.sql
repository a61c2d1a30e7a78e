-- Credits and spread adjustments by company, month of the memo and return reason.
SELECT
    gl_cmp_key,
    date_trunc('month', tran_date_key AT TIME ZONE 'UTC')::DATE AS month,
    coalesce(so_resn_code, 'Unspecific') AS reason,
    count(*) AS line_count,
    count(DISTINCT (in_brnch_key, ar_dbcrm_key)) AS memo_count,
    coalesce(sum(so_rtdtl_crmoamt), 0)::DECIMAL(28, 2) AS credit_amount,
    coalesce(sum(rounded_allocated_adjustment), 0)::DECIMAL(28, 2) AS adjustment_amount,
    coalesce(sum(net), 0)::DECIMAL(28, 2) AS net_credit
FROM allocated_lines
JOIN credit_headers USING (gl_cmp_key, in_brnch_key, ar_dbcrm_key)
JOIN return_line_attributes USING (gl_cmp_key, so_brnch_key, so_rthdr_key, so_rtdtl_key)
GROUP BY ALL

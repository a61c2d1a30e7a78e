-- Net return credits by revenue account, with branch, company and grand totals.
SELECT
    CASE grouping(gl_cmp_key, in_brnch_key, gl_acct_key)
        WHEN 0 THEN 'account' WHEN 1 THEN 'branch' WHEN 3 THEN 'company' ELSE 'total'
    END AS level,
    gl_cmp_key, in_brnch_key, gl_acct_key,
    count(*) AS line_count,
    count(DISTINCT (gl_cmp_key, in_brnch_key, ar_dbcrm_key)) AS memo_count,
    coalesce(sum(net), 0)::DECIMAL(28, 2) AS net_credit
FROM allocated_lines
GROUP BY ROLLUP (gl_cmp_key, in_brnch_key, gl_acct_key)

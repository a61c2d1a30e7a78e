-- The return lines that have no memo yet, by branch and age on 30 June 2016.
SELECT
    gl_cmp_key, so_brnch_key,
    CASE
        WHEN age > 90 THEN 'over 90' WHEN age > 60 THEN '61-90' WHEN age > 30 THEN '31-60'
        WHEN age >= 0 THEN '0-30' WHEN age < 0 THEN 'future' ELSE 'unknown'
    END AS age_bucket,
    count(DISTINCT so_rthdr_key) AS return_count,
    count(*) AS line_count,
    count(*) - count(so_rtdtl_crmoamt) AS unpriced_lines,
    coalesce(sum(so_rtdtl_crmoamt), 0)::DECIMAL(28, 4) AS open_credit
FROM (SELECT *, DATE '2016-06-30' - returned_on AS age FROM dated_lines)
WHERE ar_dbcrm_key IS NULL
GROUP BY ALL

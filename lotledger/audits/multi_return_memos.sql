-- The memo numbers that several returns share.
SELECT
    gl_cmp_key, so_brnch_key, ar_dbcrm_key,
    count(DISTINCT so_rthdr_key) AS return_count,
    count(*) AS line_count,
    count(*) FILTER (ar_dbcrm_type = 'D') AS debit_memo_lines,
    coalesce(min(postings), 0) AS ledger_lines
FROM clean_so_rtdtl_tbl
LEFT JOIN (
    SELECT
        gl_cmp_key, in_brnch_key AS so_brnch_key, ar_dbcrm_key,
        count(DISTINCT system_of_record_natural_id) AS postings
    FROM memo_postings
    GROUP BY ALL
) USING (gl_cmp_key, so_brnch_key, ar_dbcrm_key)
WHERE ar_dbcrm_key IS NOT NULL
GROUP BY ALL
HAVING return_count > 1

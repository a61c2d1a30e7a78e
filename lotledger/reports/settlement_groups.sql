-- Each credited return with the lowest return that it reaches through shared memos.
WITH RECURSIVE ties AS (
    SELECT gl_cmp_key, so_brnch_key, so_rthdr_key, ar_dbcrm_key, coalesce(sum(so_rtdtl_crmoamt), 0) AS credit
    FROM clean_so_rtdtl_tbl
    WHERE ar_dbcrm_key IS NOT NULL AND coalesce(ar_dbcrm_type, 'C') = 'C'
    GROUP BY ALL
), reach AS (
    SELECT gl_cmp_key, so_brnch_key, so_rthdr_key, so_rthdr_key AS origin FROM ties
    UNION
    SELECT gl_cmp_key, so_brnch_key, onward.so_rthdr_key, origin
    FROM reach
    JOIN ties USING (gl_cmp_key, so_brnch_key, so_rthdr_key)
    JOIN ties AS onward USING (gl_cmp_key, so_brnch_key, ar_dbcrm_key)
)
SELECT DISTINCT
    gl_cmp_key, so_brnch_key, so_rthdr_key, group_return,
    count(DISTINCT so_rthdr_key) OVER chained AS group_returns,
    count(DISTINCT ar_dbcrm_key) OVER chained AS group_memos,
    (sum(credit) OVER chained)::DECIMAL(28, 4) AS group_credit
FROM ties
JOIN (SELECT gl_cmp_key, so_brnch_key, so_rthdr_key, min(origin) AS group_return FROM reach GROUP BY ALL)
    USING (gl_cmp_key, so_brnch_key, so_rthdr_key)
WINDOW chained AS (PARTITION BY gl_cmp_key, so_brnch_key, group_return)

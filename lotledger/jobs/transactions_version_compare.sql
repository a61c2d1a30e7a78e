-- The ledger lines whose transactions change when repeats and a memo's returns count only once.
WITH version_a AS (
    SELECT * FROM return_accounting_transactions
), version_b AS (
    WITH gl_interface_tbl AS (SELECT DISTINCT * FROM clean_gl_interface_tbl),
        memo_returns AS (SELECT DISTINCT gl_cmp_key, in_brnch_key, ar_dbcrm_key FROM round_allocation)
    SELECT * FROM ($return_accounting_transactions)
)
SELECT
    subpost_number, accounting_transaction_sequence,
    min(type) FILTER (part = 'a') AS type_a,
    min(type) FILTER (part = 'b') AS type_b,
    count(*) FILTER (part = 'a') AS rows_a,
    count(*) FILTER (part = 'b') AS rows_b,
    count(*) FILTER (part = 'only a') AS only_a,
    count(*) FILTER (part = 'only b') AS only_b
FROM (
    SELECT 'a' AS part, * FROM version_a
    UNION ALL SELECT 'b', * FROM version_b
    UNION ALL SELECT 'only a', * FROM (FROM version_a EXCEPT ALL FROM version_b)
    UNION ALL SELECT 'only b', * FROM (FROM version_b EXCEPT ALL FROM version_a)
)
GROUP BY ALL
HAVING only_a + only_b > 0

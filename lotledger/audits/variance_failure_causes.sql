-- Each ledger line that fails the variance test, with the first cause whose amount closes the gap.
WITH lost AS (
    SELECT gl_cmp_key, so_brnch_key, ar_dbcrm_key, gl_acct_key, round(so_rtdtl_crmoamt, 2) AS credit
    FROM so_rtdtl_tbl
    SEMI JOIN return_line_fallout USING (gl_cmp_key, so_brnch_key, so_rthdr_key, so_rtdtl_key)
    LEFT JOIN derive_gl_account USING (gl_cmp_key, so_brnch_key, so_rthdr_key, so_rtdtl_key)
), mends AS (
    SELECT
        'equal_adjustments' AS flaw, gl_cmp_key, in_brnch_key, ar_dbcrm_key, so_prod_key AS product_key,
        unnest([ar_dbcrdtl_key, NULL]) AS mended_detail, ignored_adjustment AS mend
    FROM collapsed_adjustments JOIN adjusted_details USING (gl_cmp_key, so_brnch_key, ar_dbcrm_key, ar_dbcrdtl_key)
    UNION ALL
    SELECT 'mixed_ties', gl_cmp_key, in_brnch_key, ar_dbcrm_key, product_key, NULL, -adjustment
    FROM round_allocation
    WHERE type = 2 AND row_count = 1 AND total_credit IS NOT NULL
), parts AS (
    SELECT
        gl_cmp_key, in_brnch_key, ar_dbcrm_key, ar_dbcrdtl_key, product_key, gl_acct_key,
        sum(if(total_credit = 0, 1, so_rtdtl_crmoamt)) AS weight,
        sum(weight) OVER (PARTITION BY gl_cmp_key, in_brnch_key, ar_dbcrm_key, ar_dbcrdtl_key, product_key) AS base
    FROM round_allocation
    WHERE so_rtdtl_crmoamt IS NOT NULL
    GROUP BY gl_cmp_key, in_brnch_key, ar_dbcrm_key, ar_dbcrdtl_key, product_key, gl_acct_key
), effects (flaw, gl_cmp_key, in_brnch_key, ar_dbcrm_key, account, amount) AS (
    SELECT 'lost_lines', * FROM lost
    UNION ALL
    SELECT
        flaw, gl_cmp_key, in_brnch_key, ar_dbcrm_key, gl_acct_key,
        round((mend * 10000)::HUGEINT * (weight * 100)::HUGEINT // (base * 1000)::HUGEINT * 0.001, 2)::DECIMAL(18, 2)
    FROM parts
    JOIN (SELECT * REPLACE (sum(mend) AS mend) FROM mends GROUP BY ALL)
        USING (gl_cmp_key, in_brnch_key, ar_dbcrm_key, product_key)
    WHERE mended_detail IS NOT DISTINCT FROM ar_dbcrdtl_key
), failing AS (
    SELECT
        system_of_record_natural_id, gl_cmp_key, in_brnch_key, ar_dbcrm_key, gl_acct_key, ledger_amount, difference,
        account_credit, has_unpriced_lines,
        coalesce(sum(amount) FILTER (flaw = 'lost_lines' AND coalesce(account = gl_acct_key, true)), 0) AS lost_amount,
        coalesce(sum(amount) FILTER (flaw = 'mixed_ties' AND account = gl_acct_key), 0) AS mixed_amount,
        coalesce(sum(amount) FILTER (flaw = 'equal_adjustments' AND account = gl_acct_key), 0) AS equal_amount
    FROM variance_failures
    JOIN (SELECT DISTINCT * FROM memo_postings) USING (system_of_record_natural_id)
    JOIN (
        SELECT
            gl_cmp_key, in_brnch_key, ar_dbcrm_key, gl_acct_key, sum(net) AS account_credit,
            count(so_rtdtl_key) > count(net) AS has_unpriced_lines
        FROM allocated_lines
        GROUP BY ALL
    ) USING (gl_cmp_key, in_brnch_key, ar_dbcrm_key, gl_acct_key)
    LEFT JOIN effects USING (gl_cmp_key, in_brnch_key, ar_dbcrm_key)
    GROUP BY ALL
), tried AS (
    SELECT *, [
        attempt FOR attempt IN [
            {cause: 'multiplied', amount: 0},
            {cause: 'opposite_sign', amount: -2 * account_credit},
            {cause: 'lost_lines', amount: lost_amount},
            {cause: 'mixed_ties', amount: mixed_amount},
            {cause: 'equal_adjustments', amount: equal_amount},
            {cause: 'several_flaws', amount: lost_amount + mixed_amount + equal_amount}
        ] IF abs(ledger_amount - account_credit - attempt.amount) < 0.005 * ledger_amount
    ][1] AS proven
    FROM failing
)
SELECT
    system_of_record_natural_id, gl_cmp_key, in_brnch_key, ar_dbcrm_key, gl_acct_key, ledger_amount, difference,
    (ledger_amount - account_credit)::DECIMAL(18, 2) AS single_difference,
    coalesce(proven.cause, if(has_unpriced_lines, 'unpriced_lines', 'unexplained')) AS cause,
    proven IS NOT NULL AS confirmed,
    proven.amount::DECIMAL(18, 2) AS explained_amount
FROM tried

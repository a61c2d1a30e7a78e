-- Per company and threshold, the ledger lines and the money that would fail the variance test.
SELECT
    gl_cmp_key, threshold,
    count(*) AS tested_lines,
    count(*) FILTER (fails) AS failing_lines,
    sum(if(fails, ledger_amount, 0))::DECIMAL(28, 2) AS failing_amount,
    sum(if(fails, abs(difference), 0))::DECIMAL(28, 2) AS absolute_difference
FROM (
    SELECT *, abs(difference) >= threshold * ledger_amount::DECIMAL(28, 2) AS fails
    FROM (
        SELECT *, unnest([0.001, 0.0025, 0.005, 0.01, 0.02, 0.05])::DECIMAL(5, 4) AS threshold
        FROM assessed_lines
        WHERE ledger_amount > 0 AND difference IS NOT NULL
    )
)
GROUP BY ALL

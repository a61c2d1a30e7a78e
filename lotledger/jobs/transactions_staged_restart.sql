-- The row count and control amount of each stored stage.
SELECT stage, stage_rows, coalesce(amount, 0)::DECIMAL(28, 4) AS control_amount
FROM (
    SELECT 'round_allocation', count(*), sum(rounded_allocated_adjustment)::DECIMAL(28, 4)
    FROM round_allocation
    UNION ALL
    SELECT 'match_gl_to_returns', count(*), sum(accounting_transaction_dollar_amount)
    FROM match_gl_to_returns
    UNION ALL
    SELECT 'variance_failures', count(*), sum(difference)::DECIMAL(28, 4)
    FROM variance_failures
    UNION ALL
    SELECT 'return_accounting_transactions', count(*), sum(accounting_transaction_dollar_amount)
    FROM return_accounting_transactions
) AS totals (stage, stage_rows, amount)

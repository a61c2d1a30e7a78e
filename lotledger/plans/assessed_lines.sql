-- Each matched ledger line with its booked and its calculated amount.
SELECT *, (ledger_amount - calculated_amount)::DECIMAL(18, 2) AS difference
FROM (
    SELECT
        system_of_record_natural_id, gl_cmp_key, in_brnch_key, ar_dbcrm_key,
        round(accounting_transaction_dollar_amount, 2)::DECIMAL(18, 2) AS ledger_amount,
        sum(so_rtdtl_crmoamt + rounded_allocated_adjustment)::DECIMAL(18, 2) AS calculated_amount,
        max(gl_row_count) AS max_gl_row_count
    FROM match_gl_to_returns
    WHERE type IS NOT NULL
    GROUP BY ALL
)

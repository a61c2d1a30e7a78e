-- The matched ledger lines that differ from their calculated credit by 0.5% or more.
SELECT system_of_record_natural_id, ledger_amount, calculated_amount, difference, max_gl_row_count
FROM assessed_lines
WHERE ledger_amount > 0 AND abs(difference) >= 0.005 * ledger_amount

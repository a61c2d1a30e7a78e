-- The totals of credit memo postings per account and accounting day.
SELECT
    gl_cmp_key, gl_acct_key,
    (gl_interface_date AT TIME ZONE 'UTC')::DATE AS day,
    count(*) AS line_count,
    count(*) FILTER (gl_interface_postf IS DISTINCT FROM 1) AS unposted_lines,
    sum(debit)::DECIMAL(28, 4) AS debit_amount,
    sum(credit)::DECIMAL(28, 4) AS credit_amount
FROM ledger_lines
WHERE books_memo
GROUP BY ALL

-- The credit memo postings on which a multiple of 10,000 falls when a company's are laid end to end.
SELECT
    *,
    (
        (cumulative_amount * 10000)::HUGEINT // 100000000
        - ((cumulative_amount - absolute_amount) * 10000)::HUGEINT // 100000000
    )::BIGINT AS hits
FROM (
    SELECT
        gl_subpost_key, gl_interface_seqno, gl_cmp_key,
        abs(coalesce(booked, 0))::DECIMAL(18, 4) AS absolute_amount,
        (sum(absolute_amount) OVER so_far)::DECIMAL(28, 4) AS cumulative_amount
    FROM ledger_lines
    WHERE books_memo
    WINDOW so_far AS (PARTITION BY gl_cmp_key ORDER BY gl_subpost_key, gl_interface_seqno)
)
WHERE hits > 0

-- For every ledger line, why it is or isn't among the transactions, and with how many rows.
WITH outcomes AS (
    SELECT system_of_record_natural_id, 'inventory' AS outcome, count(*) AS n FROM branch_inventory_gl GROUP BY 1
    UNION ALL
    SELECT system_of_record_natural_id, 'unmatched', count(*) FROM branch_unmatched_gl GROUP BY 1
    UNION ALL
    SELECT system_of_record_natural_id, 'variance', count(*) FROM branch_variance_gl GROUP BY 1
    UNION ALL
    SELECT system_of_record_natural_id, if(count(so_rtdtl_crmoamt) = 0, 'no_credit', 'passed'), 0
    FROM branch_passing_gl
    GROUP BY 1
)
SELECT
    gl_subpost_key, gl_interface_seqno,
    CASE
        WHEN NOT (books_memo OR books_stock) THEN 'other_document'
        WHEN outcome IS NULL THEN 'no_return'
        WHEN coalesce(booked, 0) = 0 THEN 'zero_amount'
        ELSE outcome
    END AS disposition,
    if(booked <> 0, coalesce(n, 0), 0) AS output_rows
FROM ledger_lines
LEFT JOIN outcomes USING (system_of_record_natural_id)

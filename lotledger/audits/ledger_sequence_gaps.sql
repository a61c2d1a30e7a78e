-- The runs of sequence numbers missing inside posting batches.
SELECT
    gl_subpost_key,
    gl_interface_seqno + 1 AS first_missing,
    following - 1 AS last_missing,
    following - gl_interface_seqno - 1 AS missing_lines
FROM (
    SELECT *, lead(gl_interface_seqno) OVER (PARTITION BY gl_subpost_key ORDER BY gl_interface_seqno) AS following
    FROM ledger_lines
)
WHERE following - 1 > gl_interface_seqno

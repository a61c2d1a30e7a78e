-- Every stored ledger row, with the values that are read from it in several places.
SELECT
    *,
    gl_subpost_key || '-' || gl_interface_seqno AS system_of_record_natural_id,
    coalesce(nullif(gl_interface_dbamt, 0), gl_interface_cramt)::DECIMAL(18, 4) AS booked,
    coalesce(gl_interface_dbamt, 0) AS debit,
    coalesce(gl_interface_cramt, 0) AS credit,
    coalesce(gl_interface_srce = 'AR' AND gl_interface_docty = 'C', false) AS books_memo,
    coalesce(gl_interface_srce = 'IN' AND gl_interface_docty = 'S', false) AS books_stock
FROM clean_gl_interface_tbl

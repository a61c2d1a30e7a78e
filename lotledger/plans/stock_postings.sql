-- The ledger rows that book stock, repeats included, with the key of the return line they name.
SELECT
    * EXCLUDE (gl_cmp_key, so_prod_key),
    gl_cmp_orig AS gl_cmp_key,
    gl_intface_origent AS so_brnch_key,
    gl_intface_origdoc AS so_rthdr_key,
    gl_interface_ref3 AS so_rtdtl_key
FROM ledger_rows
WHERE books_stock

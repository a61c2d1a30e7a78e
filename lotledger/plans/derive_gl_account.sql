-- The revenue account of every return line whose product its branch lists.
SELECT
    gl_cmp_key, so_brnch_key, so_rthdr_key, so_rtdtl_key, so_prod_key,
    replace(account_mask, '@@', ledger_id) AS gl_acct_key
FROM lines_with_ledger_id
JOIN product_masks USING (gl_cmp_key, so_brnch_key, so_prod_key)

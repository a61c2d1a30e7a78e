-- Credit memo details that have a header and a listed product.
SELECT *
FROM adjusted_details
JOIN product_masks USING (gl_cmp_key, so_brnch_key, so_prod_key)
SEMI JOIN credit_headers USING (gl_cmp_key, in_brnch_key, ar_dbcrm_key)

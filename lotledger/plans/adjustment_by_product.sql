-- The amount to spread for each product of a credit memo.
SELECT
    gl_cmp_key, in_brnch_key, ar_dbcrm_key, so_prod_key AS product_key,
    sum(adjustment)::DECIMAL(18, 4) AS adjustment
FROM adjusted_details
GROUP BY ALL

-- The account mask of each product that both its company and its branch list.
SELECT DISTINCT
    gl_cmp_key, so_brnch_key, so_prod_key,
    if(so_prod_shipf = 1, so_brprd_sales, so_brprd_serv) AS account_mask
FROM clean_so_brprd_tbl
JOIN so_prod_tbl USING (gl_cmp_key, so_prod_key)

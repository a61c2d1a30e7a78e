-- The lots that are on at least one in 500 return lines.
SELECT so_prod_key, in_lot_key, count(*) AS estimated_lines
FROM so_rtdtl_tbl
WHERE so_prod_key IS NOT NULL AND in_lot_key <> ''
GROUP BY so_prod_key, in_lot_key
QUALIFY count(*) * 500 >= sum(count(*)) OVER ()

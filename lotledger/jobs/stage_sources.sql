-- Each source table's rows before and after staging.
SELECT source_table, before.source_rows, after.source_rows AS staged_rows
FROM source_row_counts AS before
JOIN (
    WITH ar_dcmadj_tbl AS (SELECT DISTINCT * FROM clean_ar_dcmadj_tbl),
        so_rthdr_tbl AS (SELECT DISTINCT * FROM clean_so_rthdr_tbl),
        so_brprd_tbl AS (SELECT DISTINCT * FROM clean_so_brprd_tbl),
        so_prod_tbl AS (SELECT * FROM memo_product_materials)
    SELECT * FROM ($source_row_counts)
) AS after USING (source_table)

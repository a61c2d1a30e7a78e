-- Per source table, how far its key is unique, filled and different from 0.
WITH keys (source_table, ids, codes) AS (
    SELECT 'ar_dbcrmhdr_tbl', [gl_cmp_key, in_brnch_key, ar_dbcrm_key], [ar_dbcrm_type]
    FROM clean_ar_dbcrmhdr_tbl
    UNION ALL SELECT 'ar_dbcrm_tbl', [gl_cmp_key, in_brnch_key, ar_dbcrm_key, ar_dbcrdtl_key], [ar_dbcrm_type]
    FROM clean_ar_dbcrm_tbl
    UNION ALL SELECT 'ar_dcmadj_tbl', [gl_cmp_key, so_brnch_key, ar_dbcrm_key, ar_dbcrdtl_key], [ar_dbcrm_type]
    FROM clean_ar_dcmadj_tbl
    UNION ALL SELECT 'so_rtdtl_tbl', [gl_cmp_key, so_brnch_key, so_rthdr_key, so_rtdtl_key], [] FROM so_rtdtl_tbl
    UNION ALL SELECT 'so_rthdr_tbl', [gl_cmp_key, so_brnch_key, so_rthdr_key], [] FROM so_rthdr_tbl
    UNION ALL SELECT 'so_brprd_tbl', [gl_cmp_key, so_brnch_key, so_prod_key], [] FROM so_brprd_tbl
    UNION ALL SELECT 'so_prod_tbl', [gl_cmp_key, so_prod_key], [] FROM so_prod_tbl
    UNION ALL SELECT 'so_hdr_tbl', [gl_cmp_key, so_brnch_key, so_hdr_key], [] FROM so_hdr_tbl
    UNION ALL SELECT 'so_dtl_tbl', [gl_cmp_key, so_brnch_key, so_hdr_key, so_dtl_key], [] FROM so_dtl_tbl
    UNION ALL SELECT 'gl_interface_tbl', [gl_subpost_key, gl_interface_seqno], [] FROM gl_interface_tbl
    UNION ALL SELECT 'en_site_tbl', [en_site_key], [site_role] FROM clean_en_site_tbl
    UNION ALL SELECT 'en_code_tbl', [], [code_list, code_key] FROM clean_en_code_tbl
), counted AS (
    SELECT *, count(*) AS n, list_count(ids) < len(ids) OR list_count(codes) < len(codes) AS has_null
    FROM keys
    GROUP BY ALL
)
SELECT
    source_table, source_rows,
    count(n) AS distinct_keys,
    count(*) FILTER (n > 1) AS repeated_keys,
    coalesce(max(n), 0) AS max_rows_per_key,
    sum(if(has_null, n, 0))::BIGINT AS null_key_rows,
    sum(if(list_contains(ids, 0), n, 0))::BIGINT AS zero_key_rows
FROM source_row_counts
LEFT JOIN counted USING (source_table)
GROUP BY ALL

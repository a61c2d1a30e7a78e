-- Per link between the tables, the child rows whose pointer is incomplete or leads nowhere.
WITH links (link, parent) AS (
    VALUES
        ('detail_header', 'memo'), ('detail_product', 'product'), ('detail_masks', 'masks'),
        ('adjustment_detail', 'detail'), ('line_return', 'return'), ('line_detail', 'detail'),
        ('line_order', 'order line'), ('line_sales_type', 'code'), ('return_bill', 'site'),
        ('order_header', 'order'), ('order_ship', 'site'), ('ledger_source', 'code'),
        ('ledger_document_type', 'code')
), children (link, ids, codes) AS (
    SELECT 'detail_header', [gl_cmp_key, in_brnch_key, ar_dbcrm_key], [ar_dbcrm_type] FROM clean_ar_dbcrm_tbl
    UNION ALL SELECT 'detail_product', [gl_cmp_key, so_prod_key], [] FROM ar_dbcrm_tbl
    UNION ALL SELECT 'detail_masks', [gl_cmp_key, in_brnch_key, so_prod_key], [] FROM ar_dbcrm_tbl
    UNION ALL SELECT 'adjustment_detail', [gl_cmp_key, so_brnch_key, ar_dbcrm_key, ar_dbcrdtl_key], [ar_dbcrm_type]
    FROM clean_ar_dcmadj_tbl
    UNION ALL SELECT 'line_return', [gl_cmp_key, so_brnch_key, so_rthdr_key], [] FROM so_rtdtl_tbl
    UNION ALL SELECT 'line_detail', [gl_cmp_key, so_brnch_key, ar_dbcrm_key, ar_dbcrdtl_key], [ar_dbcrm_type]
    FROM clean_so_rtdtl_tbl
    UNION ALL SELECT 'line_order', [gl_cmp_key, so_brnch_key, so_hdr_key, so_dtl_key], [] FROM so_rtdtl_tbl
    UNION ALL SELECT 'line_sales_type', [], ['SLTYP', so_dtl_sltyp] FROM clean_so_rtdtl_tbl
    UNION ALL SELECT 'return_bill', [ar_bill_key], ['BILL'] FROM so_rthdr_tbl
    UNION ALL SELECT 'order_header', [gl_cmp_key, so_brnch_key, so_hdr_key], [] FROM so_dtl_tbl
    UNION ALL SELECT 'order_ship', [ar_ship_key], ['SHIP'] FROM so_dtl_tbl
    UNION ALL SELECT 'ledger_source', [], ['APPCD', gl_interface_srce] FROM ledger_rows
    UNION ALL SELECT 'ledger_document_type', [], [gl_interface_srce, gl_interface_docty] FROM ledger_rows
), parents (parent, ids, codes) AS (
    SELECT 'memo', [gl_cmp_key, in_brnch_key, ar_dbcrm_key], [ar_dbcrm_type] FROM clean_ar_dbcrmhdr_tbl
    UNION SELECT 'detail', [gl_cmp_key, in_brnch_key, ar_dbcrm_key, ar_dbcrdtl_key], [ar_dbcrm_type]
    FROM clean_ar_dbcrm_tbl
    UNION SELECT 'product', [gl_cmp_key, so_prod_key], [] FROM so_prod_tbl
    UNION SELECT 'masks', [gl_cmp_key, so_brnch_key, so_prod_key], [] FROM so_brprd_tbl
    UNION SELECT 'return', [gl_cmp_key, so_brnch_key, so_rthdr_key], [] FROM so_rthdr_tbl
    UNION SELECT 'order', [gl_cmp_key, so_brnch_key, so_hdr_key], [] FROM so_hdr_tbl
    UNION SELECT 'order line', [gl_cmp_key, so_brnch_key, so_hdr_key, so_dtl_key], [] FROM so_dtl_tbl
    UNION SELECT 'site', [en_site_key], [site_role] FROM clean_en_site_tbl
    UNION SELECT 'code', [], [code_list, code_key] FROM clean_en_code_tbl
), judged AS (
    SELECT
        link, ids, codes,
        list_count(ids) < len(ids) OR list_count(codes) < len(codes) AS incomplete,
        NOT incomplete AND found IS NULL AS orphaned
    FROM links
    LEFT JOIN children USING (link)
    LEFT JOIN (SELECT *, true AS found FROM parents) USING (parent, ids, codes)
)
SELECT
    link,
    count(ids) AS child_rows,
    count(*) FILTER (incomplete) AS null_rows,
    count(*) FILTER (orphaned) AS orphan_rows,
    count(DISTINCT (ids, codes)) FILTER (orphaned) AS orphan_keys
FROM judged
GROUP BY link

-- Every credit memo detail with its adjustment, and its branch under both names.
SELECT detail.*, coalesce(adjustment, 0) AS adjustment
FROM (SELECT *, in_brnch_key AS so_brnch_key FROM clean_ar_dbcrm_tbl WHERE ar_dbcrm_type = 'C') AS detail
LEFT JOIN adjustment_by_detail USING (gl_cmp_key, so_brnch_key, ar_dbcrm_key, ar_dbcrdtl_key)

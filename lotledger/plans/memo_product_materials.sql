-- The products that occur on any memo, with their material id.
SELECT DISTINCT
    gl_cmp_key, so_prod_key, so_prod_desc, so_prod_shipf,
    left(en_item_key || coalesce('-' || nullif(im_pack_key, ''), ''), 40) AS material_id
FROM clean_so_prod_tbl
SEMI JOIN ar_dbcrm_tbl USING (gl_cmp_key, so_prod_key)

-- Each ledger line with each rule that it breaks.
SELECT *
FROM (
    SELECT
        gl_subpost_key, gl_interface_seqno,
        unnest([
            if(coalesce(gl_acct_key, '') = '', 'no_account', NULL),
            if(gl_interface_date IS NULL, 'no_date', NULL),
            if(coalesce(gl_interface_dbamt, gl_interface_cramt) IS NULL, 'no_amount', NULL),
            if(debit <> 0 AND credit <> 0, 'both_sides', NULL),
            if(list_count([gl_cmp_key, gl_interface_entid, gl_interface_docno]) < 3, 'no_document', NULL),
            if(source.code_key IS NULL, 'unknown_source', NULL),
            if(document.code_key IS NULL, 'unknown_document_type', NULL),
            if(len(gl_subpost_key::VARCHAR) > 10 OR len(gl_interface_seqno::VARCHAR) > 10, 'long_id', NULL)
        ]) AS rule
    FROM ledger_lines
    LEFT JOIN clean_en_code_tbl AS source ON source.code_list = 'APPCD' AND source.code_key = gl_interface_srce
    LEFT JOIN clean_en_code_tbl AS document
        ON document.code_list = gl_interface_srce AND document.code_key = gl_interface_docty
)
WHERE rule IS NOT NULL

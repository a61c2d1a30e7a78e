-- Every ledger row as a readable entry.
SELECT
    system_of_record_natural_id,
    gl_subpost_key AS subpost_number,
    gl_interface_seqno AS accounting_transaction_sequence,
    gl_cmp_key AS company_number,
    gl_intface_origent AS branch_number,
    gl_acct_key,
    gl_interface_srce AS source_code,
    gl_interface_docty AS document_type_code,
    source.code_desc AS source_name,
    document.code_desc AS document_type_name,
    gl_interface_date AS accounting_transaction_datetime,
    gl_interface_crtdt AS source_entry_datetime,
    if(debit = 0, 'credit', 'debit') AS accounting_transaction_amount_type_name,
    booked AS accounting_transaction_dollar_amount,
    if(gl_interface_postf = 1, 'Y', 'N') AS posted_flag,
    sa_user_key AS update_user_id,
    gl_tran_key AS transaction_group_number,
    gl_interface_desc AS accounting_transaction_detail_description
FROM ledger_rows
LEFT JOIN clean_en_code_tbl AS source ON source.code_list = 'APPCD' AND source.code_key = gl_interface_srce
LEFT JOIN clean_en_code_tbl AS document
    ON document.code_list = gl_interface_srce AND document.code_key = gl_interface_docty

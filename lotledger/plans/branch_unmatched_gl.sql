-- Type 4: postings of a return's credit memo on no credit line's account.
SELECT
    system_of_record_natural_id, gl_row_count,
    4 AS type,
    gl_cmp_key, in_brnch_key, ar_dbcrm_key, gl_acct_key,
    accounting_transaction_dollar_amount AS rounded_gl_amount
FROM match_gl_to_returns AS posting
WHERE posting.type IS NULL

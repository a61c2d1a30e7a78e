-- Each memo's net credit per return in the customer's currency, at the memo's date and at the return's.
WITH quotes AS (
    SELECT *, (gl_exrate_date AT TIME ZONE 'UTC')::DATE AS day FROM clean_gl_exrate_tbl WHERE gl_exrate_rate > 0
), credited AS (
    SELECT
        gl_cmp_key, in_brnch_key, ar_dbcrm_key, so_rthdr_key, en_cust_key, gl_crncy_key,
        (tran_date_key AT TIME ZONE 'UTC')::DATE AS memo_day,
        (so_rthdr_rtdt AT TIME ZONE 'UTC')::DATE AS return_day,
        coalesce(sum(net), 0)::DECIMAL(28, 2) AS net_credit
    FROM allocated_lines
    JOIN credit_headers USING (gl_cmp_key, in_brnch_key, ar_dbcrm_key)
    LEFT JOIN (SELECT DISTINCT * FROM clean_so_rthdr_tbl) USING (gl_cmp_key, so_brnch_key, so_rthdr_key)
    WHERE so_rtdtl_key IS NOT NULL
    GROUP BY ALL
), rated AS (
    SELECT
        credited.*,
        arg_max(gl_exrate_rate, (day, gl_exrate_key)) FILTER (day <= memo_day) AS memo_quote,
        arg_max(gl_exrate_rate, (day, gl_exrate_key)) FILTER (day <= return_day) AS return_quote
    FROM credited LEFT JOIN quotes USING (gl_crncy_key)
    GROUP BY ALL
)
SELECT
    gl_cmp_key, in_brnch_key, ar_dbcrm_key, so_rthdr_key, en_cust_key, gl_crncy_key, net_credit,
    if(gl_crncy_key = 'USD', 1, memo_quote)::DECIMAL(14, 6) AS memo_rate,
    if(gl_crncy_key = 'USD', 1, return_quote)::DECIMAL(14, 6) AS return_rate,
    round(net_credit * memo_rate, 2)::DECIMAL(28, 2) AS customer_credit,
    round(net_credit * return_rate, 2)::DECIMAL(28, 2) AS credit_at_return,
    (customer_credit - credit_at_return)::DECIMAL(28, 2) AS exchange_difference
FROM rated

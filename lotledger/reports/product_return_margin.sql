-- Per product, the net credit given less the value of the stock that came back.
WITH credited AS (
    SELECT gl_cmp_key, product_key, sum(net) AS given FROM allocated_lines GROUP BY ALL
), restocked AS (
    SELECT return_company AS gl_cmp_key, product_key, sum(debit - credit) AS regained
    FROM (SELECT DISTINCT * FROM branch_inventory_gl)
    JOIN ledger_lines USING (system_of_record_natural_id)
    WHERE gl_acct_key LIKE '14%' AND product_key IS NOT NULL
    GROUP BY ALL
)
SELECT
    gl_cmp_key, product_key,
    coalesce(given, 0)::DECIMAL(28, 2) AS net_credit,
    coalesce(regained, 0)::DECIMAL(28, 4) AS stock_value,
    (net_credit - stock_value)::DECIMAL(28, 4) AS lost_margin
FROM credited
FULL JOIN restocked USING (gl_cmp_key, product_key)

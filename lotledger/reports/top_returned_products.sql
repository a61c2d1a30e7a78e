-- Each branch's ten products with the greatest net return credit.
SELECT
    gl_cmp_key, in_brnch_key,
    (row_number() OVER (branch ORDER BY net_credit DESC, product_key))::INTEGER AS place,
    product_key, line_count, net_credit,
    net_credit::DOUBLE / nullif(sum(net_credit) OVER branch, 0)::DOUBLE AS branch_share
FROM (
    SELECT gl_cmp_key, in_brnch_key, product_key, count(*) AS line_count, sum(net)::DECIMAL(28, 2) AS net_credit
    FROM allocated_lines
    WHERE net IS NOT NULL
    GROUP BY ALL
)
WINDOW branch AS (PARTITION BY gl_cmp_key, in_brnch_key)
QUALIFY place <= 10

-- Each customer with the lowest customer that they reach through shared return lines.
WITH RECURSIVE parties AS (
    SELECT *
    FROM (
        SELECT
            (gl_cmp_key, so_brnch_key, so_rthdr_key, so_rtdtl_key) AS line,
            unnest([billing_customer_code, ordering_customer_id, receiving_customer_id]) AS customer_key
        FROM return_line_attributes
    )
    WHERE customer_key IS NOT NULL
), partners AS (
    SELECT DISTINCT one.customer_key, other.customer_key AS partner
    FROM parties AS one
    JOIN parties AS other USING (line)
), lowest (customer_key, group_key) USING KEY (customer_key) AS (
    SELECT DISTINCT customer_key, customer_key FROM parties
    UNION ALL
    SELECT partner, min(news.group_key)
    FROM lowest AS news
    JOIN partners USING (customer_key)
    JOIN recurring.lowest AS known ON known.customer_key = partner
    WHERE news.group_key < known.group_key
    GROUP BY partner
)
SELECT DISTINCT
    customer_key, group_key,
    count(DISTINCT customer_key) OVER chained AS group_customers,
    count(DISTINCT line) OVER chained AS group_lines
FROM parties
JOIN lowest USING (customer_key)
WINDOW chained AS (PARTITION BY group_key)

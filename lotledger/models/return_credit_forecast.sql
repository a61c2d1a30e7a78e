-- Each branch's least-squares line through its monthly credits, continued for three months.
WITH totals AS (
    SELECT
        gl_cmp_key, so_brnch_key,
        date_diff('month', DATE '2000-01-01', date_trunc('month', returned_on)) AS x,
        sum(so_rtdtl_crmoamt) AS y
    FROM dated_lines
    WHERE returned_on IS NOT NULL
    GROUP BY ALL
), history AS (
    SELECT gl_cmp_key, so_brnch_key, unnest(range((SELECT min(x) FROM totals), (SELECT max(x) + 1 FROM totals))) AS x
    FROM (SELECT DISTINCT gl_cmp_key, so_brnch_key FROM totals)
), fitted AS (
    SELECT
        gl_cmp_key, so_brnch_key,
        avg(x) AS mean_x,
        avg(coalesce(y, 0)) AS mean_y,
        if(count(*) = 1, 0, regr_slope(coalesce(y, 0), x)) AS monthly_trend,
        max(x) AS last_x
    FROM history
    LEFT JOIN totals USING (gl_cmp_key, so_brnch_key, x)
    GROUP BY ALL
)
SELECT
    gl_cmp_key, so_brnch_key,
    (DATE '2000-01-01' + to_months(x::INTEGER))::DATE AS month,
    mean_y + monthly_trend * (x - mean_x) AS forecast_credit,
    monthly_trend
FROM (SELECT *, last_x + unnest([1, 2, 3]) AS x FROM fitted)

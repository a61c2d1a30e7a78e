-- Per allocated memo, the adjustments spread over its return lines against those recorded.
SELECT
    gl_cmp_key, in_brnch_key, ar_dbcrm_key,
    coalesce(min(recorded), 0)::DECIMAL(18, 2) AS recorded_adjustment,
    coalesce(sum(rounded_allocated_adjustment) FILTER (type = 1), 0)::DECIMAL(18, 2) AS untied_allocated,
    coalesce(sum(rounded_allocated_adjustment) FILTER (type = 2), 0)::DECIMAL(18, 2) AS tied_allocated,
    (untied_allocated + tied_allocated - recorded_adjustment)::DECIMAL(18, 2) AS difference,
    count(DISTINCT type) = 2 AS mixed_ties
FROM allocated_lines
LEFT JOIN (
    SELECT gl_cmp_key, so_brnch_key, ar_dbcrm_key, sum(round(adjustment, 2)) AS recorded
    FROM adjustment_by_detail
    GROUP BY ALL
) USING (gl_cmp_key, so_brnch_key, ar_dbcrm_key)
GROUP BY gl_cmp_key, in_brnch_key, ar_dbcrm_key

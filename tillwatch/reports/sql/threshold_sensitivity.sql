-- uses: user_check_rate_stats
WITH percentiles AS (
    SELECT
        min_tx,
        quantile_cont(check_complete_rate, [0.05, 0.1, 0.2]::DOUBLE[]) AS lows,
        quantile_cont(check_complete_rate, [0.85, 0.9, 0.95]::DOUBLE[]) AS highs
    FROM (VALUES (10), (30), (100)) AS volumes (min_tx)
    LEFT JOIN user_check_rate_stats ON total_transactions >= min_tx
    GROUP BY ALL
),
scenarios AS (
    SELECT
        min_tx, low_percentile, high_percentile,
        greatest(lows[low.place], 0.05) AS low_cutoff,
        least(highs[high.place], 0.5) AS high_cutoff
    FROM percentiles,
        (VALUES (1, 5), (2, 10), (3, 20)) AS low (place, low_percentile),
        (VALUES (1, 85), (2, 90), (3, 95)) AS high (place, high_percentile)
),
labelled AS (
    SELECT
        min_tx, low_percentile, high_percentile,
        CASE
            WHEN total_transactions <= min_tx THEN 'unscored'
            WHEN check_complete_rate - low_cutoff < 1e-14 THEN 'low'
            WHEN high_cutoff - check_complete_rate < 1e-14 THEN 'high'
            ELSE 'normal'
        END AS label,
        first_value(label) OVER (
            PARTITION BY store_number, user_id ORDER BY min_tx, low_percentile, high_percentile
        ) AS usual_label
    FROM scenarios, user_check_rate_stats
)
SELECT
    scenarios.*,
    count(*) FILTER (label = 'unscored') AS unscored,
    count(*) FILTER (label = 'low') AS very_low,
    count(*) FILTER (label = 'high') AS very_high,
    count(*) FILTER (label = 'normal') AS normal,
    count(*) FILTER (label <> usual_label) AS changed
FROM scenarios
NATURAL LEFT JOIN labelled
GROUP BY ALL

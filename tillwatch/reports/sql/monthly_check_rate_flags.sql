-- uses: sales
WITH monthly AS (
    SELECT
        date_trunc('month', transaction_date)::DATE AS month_start,
        store_number,
        user_id,
        count(*) AS total_transactions,
        avg(id_check_complete::INT) AS check_complete_rate
    FROM sales
    WHERE transaction_date IS NOT NULL
    GROUP BY ALL
),
percentiles AS (
    SELECT month_start, quantile_cont(check_complete_rate, [0.05, 0.85]::DOUBLE[]) AS rates
    FROM monthly
    WHERE total_transactions >= 10
    GROUP BY ALL
),
labelled AS (
    SELECT
        monthly.*,
        greatest(rates[1], 0.05) AS low_cutoff,
        least(rates[2], 0.5) AS high_cutoff,
        CASE
            WHEN total_transactions <= 10 THEN 'Unscored - low volume'
            WHEN check_complete_rate - low_cutoff < 1e-14 THEN 'Very low - rarely checking ID'
            WHEN high_cutoff - check_complete_rate < 1e-14
                THEN 'Very high - checking almost everyone'
            ELSE 'Normal'
        END AS check_rate_flag
    FROM monthly
    LEFT JOIN percentiles USING (month_start)
)
SELECT this.*, previous.check_rate_flag AS previous_flag
FROM labelled AS this
LEFT JOIN labelled AS previous
    ON previous.month_start + INTERVAL 1 MONTH = this.month_start
    AND previous.store_number IS NOT DISTINCT FROM this.store_number
    AND previous.user_id IS NOT DISTINCT FROM this.user_id

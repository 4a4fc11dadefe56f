WITH days AS (
    SELECT complaint_category, created_day, count(*) AS complaints
    FROM {{timed_tweets}}
    WHERE created_day IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.*,
    coalesce(sum(earlier.complaints), 0)::BIGINT AS previous_28_days,
    this.complaints >= 5
        AND 28 * this.complaints >= 3 * previous_28_days
        AND this.created_day >= (SELECT min(created_day) + 28 FROM days) AS is_spike
FROM days AS this
LEFT JOIN days AS earlier
    ON this.complaint_category = earlier.complaint_category
    AND this.created_day - earlier.created_day BETWEEN 1 AND 28
GROUP BY this.complaint_category, this.created_day, this.complaints

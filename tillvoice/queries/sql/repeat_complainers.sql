WITH
    negative AS (FROM {{timed_tweets}} WHERE sentiment = 'Negative' AND author_id IS NOT NULL),
    measured AS (
        SELECT
            *,
            count(*) OVER (PARTITION BY author_id, complaint_category) AS of_its_kind,
            (
                SELECT count(*)
                FROM negative AS later
                WHERE later.author_id = this.author_id
                    AND later.created_time >= this.created_time
                    AND later.created_time < this.created_time + INTERVAL 168 HOUR
            ) AS in_its_week
        FROM negative AS this
    )
SELECT
    author_id,
    count(*) AS negative_tweets,
    first(complaint_category ORDER BY of_its_kind DESC, complaint_category) AS main_complaint,
    min(created_time) AS first_time,
    max(created_time) AS last_time,
    max(in_its_week) AS most_in_7_days
FROM measured
GROUP BY author_id
HAVING negative_tweets >= 3

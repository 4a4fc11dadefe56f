WITH
    cases AS (
        SELECT
            complaint_category,
            created_time::DATE AS opened_on,
            (created_time + to_seconds(wait_seconds))::DATE AS answered_on
        FROM {{first_response_times}}
        JOIN {{exported_tweets}} USING (tweet_id, complaint_category)
        WHERE created_time IS NOT NULL
    ),
    days AS (SELECT DISTINCT complaint_category, unnest([opened_on, answered_on]) AS day FROM cases)
SELECT
    complaint_category,
    day,
    count(*) FILTER (opened_on = day) AS opened,
    count(*) FILTER (answered_on = day) AS answered,
    count(*) FILTER (opened_on <= day AND (answered_on IS NULL OR answered_on > day)) AS waiting
FROM days
JOIN cases USING (complaint_category)
WHERE day IS NOT NULL
GROUP BY ALL

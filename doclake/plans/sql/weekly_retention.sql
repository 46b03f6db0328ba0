WITH cohorts AS (
    SELECT _id AS user_id,
           date_trunc('week', signup_at)::DATE AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week) AS cohort_users
    FROM accounts
    WHERE is_last AND collection = 'users'
)
SELECT cohort_week,
       ((date_trunc('week', created_at)::DATE - cohort_week) // 7)::INTEGER AS week_offset,
       count(DISTINCT user_id) AS active_users,
       cohort_users,
       active_users / cohort_users AS share
FROM chats JOIN cohorts USING (user_id)
WHERE is_last AND week_offset >= 0
GROUP BY cohort_week, week_offset, cohort_users

WITH entrants AS (
    SELECT user_id, first(channel_name ORDER BY seen_at, session_id) AS channel_name, min(seen_at) AS entered_at
    FROM visits GROUP BY user_id
), cohorts AS (
    SELECT *, date_trunc('week', entered_at) AS monday,
        count(*) OVER (PARTITION BY channel_name, monday) AS cohort_users
    FROM entrants
), activity AS (
    SELECT user_id, seen_at, cost, NULL AS revenue FROM visits LEFT JOIN session_costs USING (session_id)
    UNION ALL SELECT user_id, ordered_at, NULL, revenue FROM purchases
)
SELECT *, sum(cost) OVER so_far AS cumulative_cost, sum(revenue) OVER so_far AS cumulative_revenue
FROM (
    SELECT channel_name, strftime(monday, '%Y-%m-%d') AS cohort_week,
        ((seen_at::DATE - monday::DATE) // 7)::INT AS age_weeks, cohort_users, count(revenue) AS orders,
        coalesce(sum(cost), 0) AS cost, coalesce(sum(revenue), 0) AS revenue
    FROM activity JOIN cohorts USING (user_id) WHERE seen_at >= entered_at GROUP BY 1, 2, 3, 4
)
WINDOW so_far AS (PARTITION BY channel_name, cohort_week ORDER BY age_weeks)

-- Hotel revenue of each cohort month by month, and its running total per guest.
WITH aged AS (
    SELECT guest_id, prices,
           date_trunc('month', min(stay_date) OVER (PARTITION BY guest_id))::DATE AS cohort_month,
           date_diff('month', cohort_month, stay_date)::INTEGER AS months_since
    FROM hotel_reservations WHERE guest_id IS NOT NULL AND stay_date IS NOT NULL
)
SELECT cohort_month, months_since, coalesce(sum(prices), 0)::DECIMAL(20, 2) AS revenue,
       (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since))::DECIMAL(30, 2)
           AS cumulative_revenue,
       cumulative_revenue / members AS value_per_guest
FROM aged
JOIN (SELECT cohort_month, count(DISTINCT guest_id) AS members FROM aged GROUP BY 1) USING (cohort_month)
GROUP BY cohort_month, months_since, members

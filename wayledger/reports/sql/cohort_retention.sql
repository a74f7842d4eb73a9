-- The share of each cohort that stays in each month.
WITH stay AS (
    SELECT guest_id, date_trunc('month', stay_date)::DATE AS activity_month,
           date_trunc('month', min(stay_date) OVER (PARTITION BY guest_id))::DATE AS cohort_month
    FROM hotel_reservations WHERE guest_id IS NOT NULL
)
SELECT cohort_month, activity_month,
       100 * count(DISTINCT guest_id)
           / (SELECT count(DISTINCT guest_id) FROM stay peer WHERE peer.cohort_month = stay.cohort_month)
           AS retention_rate
FROM stay
WHERE cohort_month IS NOT NULL
GROUP BY cohort_month, activity_month
ORDER BY 1, 2 NULLS LAST

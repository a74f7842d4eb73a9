-- The retention report of each year, computed afresh from all stays received by then.
WITH stay AS (
    SELECT guest_id, date_trunc('month', stay_date)::DATE AS activity_month,
           year(received_at)::INTEGER AS received
    FROM hotel_reservations WHERE guest_id IS NOT NULL AND stay_date IS NOT NULL
),
known AS (
    SELECT *, min(activity_month) OVER (PARTITION BY batch_year, guest_id) AS cohort_month
    FROM (SELECT DISTINCT received AS batch_year FROM stay) JOIN stay ON received <= batch_year
)
SELECT batch_year, cohort_month, activity_month, count(DISTINCT guest_id) AS active_guests, cohort_size
FROM (SELECT *, count(DISTINCT guest_id) OVER (PARTITION BY batch_year, cohort_month) AS cohort_size FROM known)
GROUP BY ALL

-- The share of each source's rows per month that arrived within 2, 7 and 30 days.
WITH arrival AS (
    SELECT 'hotel_reservations' AS table_name, stay_date AS day, received_at FROM hotel_reservations
    UNION ALL SELECT 'rent_reservations', rent_date, received_at FROM rent_reservations
    UNION ALL SELECT 'flight_reviews', review_date, received_at FROM flight_reviews
    UNION ALL
    SELECT 'hotel_review_feed', try_cast(review_date[:10] AS DATE), received_at FROM hotel_review_feed
    WHERE regexp_full_match(review_date, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?Z)?')
      AND review_date NOT LIKE '0000%'
)
SELECT table_name, date_trunc('month', day)::DATE AS month, count(*) AS row_count,
       100 * count(*) FILTER (delay <= 2) / count(*) AS in_after_2_days,
       100 * count(*) FILTER (delay <= 7) / count(*) AS in_after_7_days,
       100 * count(*) FILTER (delay <= 30) / count(*) AS in_after_30_days,
       max(delay)::INTEGER AS longest_delay
FROM (SELECT *, received_at::DATE - day AS delay FROM arrival WHERE day IS NOT NULL)
GROUP BY ALL

-- Each review with the latest of all earlier stays of its author in its hotel.
WITH dated_line AS (
    SELECT *, CASE
        WHEN regexp_full_match(review_date, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?Z)?')
         AND review_date NOT LIKE '0000%'
        THEN try_cast(rtrim(review_date, 'Z') AS TIMESTAMP)
    END AS reviewed_at
    FROM hotel_review_feed
),
review AS (
    SELECT line_no, hotel_key, guest_id, reviewed_at::DATE AS review_day FROM dated_line
    WHERE hotel_key IS NOT NULL AND guest_id IS NOT NULL AND reviewed_at IS NOT NULL
)
SELECT line_no, review_day, id AS stay_id, (review_day - stay_date)::INTEGER AS days_after
FROM review
LEFT JOIN (SELECT * FROM hotel_reservations JOIN rooms USING (room_id)) stay
  ON stay.guest_id = review.guest_id AND stay.hotel_key = review.hotel_key AND stay_date <= review_day
QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY stay_date DESC, id DESC) = 1

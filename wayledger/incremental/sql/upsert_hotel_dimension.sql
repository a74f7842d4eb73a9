-- Hotels numbered by their first mention and described by their last, from the whole feed at once.
WITH mention AS (SELECT *, year(received_at)::INTEGER AS delivery FROM hotel_review_feed),
earliest AS (
    FROM mention QUALIFY row_number() OVER (PARTITION BY hotel_key ORDER BY delivery, line_no) = 1
),
latest AS (
    FROM mention QUALIFY row_number() OVER (PARTITION BY hotel_key ORDER BY delivery DESC, line_no DESC) = 1
)
SELECT row_number() OVER (ORDER BY earliest.delivery, earliest.line_no) AS hotel_id, hotel_key,
       latest.name, latest.city, latest.stars, earliest.delivery AS first_year, latest.delivery AS last_year
FROM earliest JOIN latest USING (hotel_key)

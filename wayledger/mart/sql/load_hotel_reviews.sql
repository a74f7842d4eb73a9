-- The first review per hotel, known guest and instant, if its rating fits.
WITH hotel_number AS (
    SELECT hotel_key, row_number() OVER (ORDER BY min(line_no)) AS hotel_id
    FROM hotel_review_feed WHERE hotel_key IS NOT NULL GROUP BY hotel_key
),
dated_line AS (
    SELECT *, CASE
        WHEN regexp_full_match(review_date, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?Z)?')
         AND review_date NOT LIKE '0000%'
        THEN try_cast(rtrim(review_date, 'Z') AS TIMESTAMP)
    END AS reviewed_at
    FROM hotel_review_feed
),
first_review AS (
    SELECT * FROM dated_line JOIN hotel_number USING (hotel_key)
    WHERE reviewed_at IS NOT NULL AND guest_id IN (SELECT guest_id FROM guests)
    QUALIFY row_number() OVER (PARTITION BY hotel_id, guest_id, reviewed_at ORDER BY line_no) = 1
)
SELECT hotel_id, guest_id, reviewed_at AS date, review_text AS reviews,
       round(review_rating, 1)::DECIMAL(2, 1) AS rating_score
FROM first_review
WHERE coalesce(abs(review_rating), 0) < 9.95

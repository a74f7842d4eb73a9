-- Each plane as its first leg describes it.
WITH airline_number AS (
    SELECT airline, row_number() OVER (ORDER BY min(flight_id)) AS airline_company_id
    FROM flight_feed GROUP BY airline
),
first_leg AS (
    SELECT * FROM flight_feed
    WHERE plane_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY plane_id ORDER BY flight_id) = 1
)
SELECT plane_id, plane_type, flying_num, passenger_num, airline_company_id
FROM first_leg JOIN airline_number ON first_leg.airline IS NOT DISTINCT FROM airline_number.airline
WHERE coalesce(length(plane_type), 0) <= 50

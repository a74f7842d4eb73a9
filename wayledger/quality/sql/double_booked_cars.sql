-- The rentals that share days of their car with another booking, compared pair by pair.
WITH held AS (
    SELECT *, rent_date - DATE '1970-01-01' AS opens, opens + duration AS closes
    FROM rent_reservations WHERE duration >= 1
),
clash AS (
    SELECT DISTINCT own.id, own.car_id, own.rent_date,
           greatest(own.opens, rival.opens) AS opens, least(own.closes, rival.closes) AS closes
    FROM held own JOIN held rival
      ON own.car_id = rival.car_id AND own.reservation_id <> rival.reservation_id
     AND own.opens < rival.closes AND rival.opens < own.closes
),
counted AS (
    SELECT *, max(closes) OVER (
        PARTITION BY id ORDER BY opens, closes ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS counted_until
    FROM clash
)
SELECT id, car_id, rent_date, sum(greatest(closes - greatest(opens, counted_until), 0))::INTEGER AS shared_days
FROM counted
GROUP BY ALL

-- The share of all guests with exactly each combination of services.
WITH habit AS (
    SELECT concat(
        if(guest_id IN (SELECT guest_id FROM hotel_reservations), 'h', ''),
        if(guest_id IN (SELECT guest_id FROM rent_reservations), 'r', ''),
        if(guest_id IN (SELECT passenger_id FROM flight_feed), 'f', '')
    ) AS uses
    FROM guests
),
mix(activity_type, uses) AS (
    VALUES ('Hotel Only', 'h'), ('Rent Only', 'r'), ('Flight Only', 'f'), ('Hotel & Rent', 'hr'),
           ('Hotel & Flight', 'hf'), ('Rent & Flight', 'rf'), ('All Activities', 'hrf')
)
SELECT activity_type,
       100 * (SELECT count(*) FROM habit WHERE habit.uses = mix.uses)
           / (SELECT nullif(count(*), 0) FROM guests) AS percentage
FROM mix
ORDER BY activity_type

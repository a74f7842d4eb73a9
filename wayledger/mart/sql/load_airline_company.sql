-- The airlines of the flight file with their first listed office.
WITH airline_number AS (
    SELECT airline, row_number() OVER (ORDER BY min(flight_id)) AS airline_company_id
    FROM flight_feed GROUP BY airline
),
office AS (
    SELECT * FROM company_addresses
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY line_no) = 1
)
SELECT airline_company_id, airline AS name, address, city, state, country, zip AS zip_code
FROM airline_number LEFT JOIN office ON airline IS NOT DISTINCT FROM office.name
WHERE coalesce(length(airline), 0) <= 100
  AND coalesce(length(address), 0) <= 100
  AND coalesce(length(city), 0) <= 50
  AND coalesce(length(state), 0) <= 50
  AND coalesce(length(country), 0) <= 50
  AND coalesce(length(zip), 0) <= 10

-- The versions of each hotel that has more than one.
WITH hotel_version AS (
    SELECT hotel_key, name, address, city, province, country, postal_code,
           min(line_no) AS first_line_no, count(*) AS row_count
    FROM hotel_review_feed WHERE hotel_key IS NOT NULL GROUP BY ALL
)
SELECT hotel_key, (row_number() OVER by_line)::INTEGER AS version_no, first_line_no, row_count,
       concat_ws(',',
           if(name IS DISTINCT FROM first_value(name) OVER by_line, 'name', NULL),
           if(address IS DISTINCT FROM first_value(address) OVER by_line, 'address', NULL),
           if(city IS DISTINCT FROM first_value(city) OVER by_line, 'city', NULL),
           if(province IS DISTINCT FROM first_value(province) OVER by_line, 'province', NULL),
           if(country IS DISTINCT FROM first_value(country) OVER by_line, 'country', NULL),
           if(postal_code IS DISTINCT FROM first_value(postal_code) OVER by_line, 'postal_code', NULL)
       ) AS differs_in
FROM hotel_version
WINDOW by_line AS (PARTITION BY hotel_key ORDER BY first_line_no)
QUALIFY count(*) OVER (PARTITION BY hotel_key) > 1

-- The classes of the values in each text column, and the type that they allow.
WITH column_values AS (
    SELECT 'vehicle_listings' AS table_name, *
    FROM (SELECT list(COLUMNS(* EXCLUDE (line_no, listing_id))) FROM vehicle_listings)
        UNPIVOT INCLUDE NULLS (fields FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'company_addresses', *
    FROM (SELECT list(COLUMNS(* EXCLUDE (line_no))) FROM company_addresses)
        UNPIVOT INCLUDE NULLS (fields FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'rooms', *
    FROM (SELECT list(COLUMNS(* EXCLUDE (room_id, occupancy))) FROM rooms)
        UNPIVOT INCLUDE NULLS (fields FOR column_name IN (COLUMNS(*)))
),
classified AS (
    SELECT table_name, column_name, coalesce([
        CASE WHEN field IS NULL OR regexp_full_match(field, ' *(NA)? *') THEN 'm'
             WHEN regexp_full_match(field, ' *[+-]?[0-9]{1,18} *') THEN 'i'
             WHEN regexp_full_match(field, ' *[+-]?[0-9]+\.[0-9]+ *') THEN 'd'
             ELSE 't' END
        FOR field IN fields
    ], []) AS classes
    FROM column_values
),
counted AS (
    SELECT table_name, column_name,
           len([c FOR c IN classes IF c = 'm']) AS missing, len([c FOR c IN classes IF c = 'i']) AS integers,
           len([c FOR c IN classes IF c = 'd']) AS decimals, len([c FOR c IN classes IF c = 't']) AS texts
    FROM classified
)
SELECT *, CASE WHEN texts > 0 THEN 'string' WHEN decimals > 0 THEN 'double'
               WHEN integers > 0 THEN 'bigint' ELSE 'string' END AS inferred_type
FROM counted

-- For each account, all accounts that it reaches through shared emails and phones.
WITH RECURSIVE contact AS (
    SELECT guest_id,
           '@' || translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS token
    FROM guests WHERE trim(email, ' ') <> ''
    UNION ALL
    SELECT guest_id, regexp_replace(phone, '[^0-9]', '', 'g') FROM guests WHERE regexp_matches(phone, '[1-9]')
),
link AS (SELECT a.guest_id AS here, b.guest_id AS there FROM contact a JOIN contact b USING (token)),
reach(guest_id, reached) AS (
    SELECT guest_id, guest_id FROM guests
    UNION
    SELECT guest_id, there FROM reach JOIN link ON reached = here
)
SELECT guest_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY guest_id

-- The legs whose times and duration differ by more than five minutes.
WITH timed AS (
    SELECT flight_id,
           ((date_diff('second', try_cast(take_off AS TIME), try_cast(landing AS TIME)) + 86400) % 86400)::INTEGER
               AS clock_seconds,
           try_cast(round(duration * 3600) AS INTEGER) AS stated_seconds
    FROM flight_feed
    WHERE regexp_full_match(take_off, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
      AND regexp_full_match(landing, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
      AND duration BETWEEN 0 AND 1000
)
SELECT *, least(abs(clock_seconds - stated_seconds % 86400),
                86400 - abs(clock_seconds - stated_seconds % 86400)) AS gap_seconds
FROM timed
WHERE gap_seconds > 300

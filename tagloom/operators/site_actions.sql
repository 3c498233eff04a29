-- The actions whose user, site and time are known.
-- uses: actions
SELECT * FROM actions WHERE uid <> '' AND sid <> '' AND event_time IS NOT NULL

-- needs: poll_rows
SELECT r.* EXCLUDE (prev_poll_id) FROM poll_rows r
WHERE NOT EXISTS (SELECT 1 FROM poll_rows q WHERE q.poll_id = r.prev_poll_id
                  AND q.scheduled_trip_id IS NOT DISTINCT FROM r.scheduled_trip_id
                  AND q.vehicle_id IS NOT DISTINCT FROM r.vehicle_id
                  AND q.datetime IS NOT DISTINCT FROM r.datetime)

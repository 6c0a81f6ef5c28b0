-- Distinct rows of each poll with the previous poll present.
SELECT r.*, p.prev_poll_id
FROM (SELECT DISTINCT * FROM vehicle_reports) r
JOIN (SELECT poll_id, lag(poll_id) OVER (ORDER BY poll_id) AS prev_poll_id
      FROM (SELECT DISTINCT poll_id FROM vehicle_reports)) p USING (poll_id)

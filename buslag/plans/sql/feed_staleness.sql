-- Copies inside one poll are identical rows; each counts once.
SELECT poll_id, min(polled_at) AS polled_at, count(DISTINCT vehicle_id) AS n_vehicles,
  avg(epoch(polled_at - datetime)) AS mean_age_s, max(epoch(polled_at - datetime)) AS max_age_s,
  count(*) FILTER (WHERE epoch(polled_at - datetime) > 60) AS n_older_60
FROM (SELECT DISTINCT * FROM vehicle_reports)
GROUP BY poll_id

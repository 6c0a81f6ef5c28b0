-- Status-200 bodies that are JSON objects with a BusPositions array (key case ignored); one row per item.
WITH polls AS (SELECT poll_id, polled_at, CASE WHEN json_valid(body) AND body <> '' THEN body END AS jb
               FROM (SELECT DISTINCT * FROM poll_payloads WHERE status = 200)),
arr AS (SELECT poll_id, polled_at, j.value AS positions
        FROM polls, json_each(polls.jb) j
        WHERE json_type(polls.jb) = 'OBJECT' AND lower(j.key) = 'buspositions' AND json_type(j.value) = 'ARRAY'),
items AS (SELECT poll_id, polled_at, i.value AS item, i.key AS pos FROM arr, json_each(arr.positions) i),
kv AS (SELECT poll_id, polled_at, pos, lower(f.key) AS k,
              CASE WHEN json_type(f.value) = 'NULL' THEN NULL
                   WHEN json_type(f.value) = 'VARCHAR' THEN f.value ->> '$'
                   ELSE f.value::VARCHAR END AS v
       FROM items, json_each(items.item) f),
wide AS (SELECT poll_id, polled_at, pos,
  first(nullif(v, '') ORDER BY k) FILTER (WHERE k = 'datetime') AS datetime,
  first(nullif(v, '')) FILTER (WHERE k = 'deviation') AS deviation,
  first(nullif(v, '')) FILTER (WHERE k = 'directionnum') AS direction_num,
  first(nullif(v, '')) FILTER (WHERE k = 'directiontext') AS direction_text,
  first(nullif(v, '')) FILTER (WHERE k = 'lat') AS lat,
  first(nullif(v, '')) FILTER (WHERE k = 'lon') AS lon,
  first(nullif(v, '')) FILTER (WHERE k = 'routeid') AS route_short_name,
  first(nullif(v, '')) FILTER (WHERE k = 'tripendtime') AS trip_end_time,
  first(nullif(v, '')) FILTER (WHERE k = 'tripheadsign') AS trip_headsign,
  first(nullif(v, '')) FILTER (WHERE k = 'tripid') AS scheduled_trip_id,
  first(nullif(v, '')) FILTER (WHERE k = 'tripstarttime') AS trip_start_time,
  first(nullif(v, '')) FILTER (WHERE k = 'vehicleid') AS vehicle_id
  FROM (SELECT * FROM items LEFT JOIN kv USING (poll_id, polled_at, pos)) GROUP BY poll_id, polled_at, pos)
SELECT poll_id, polled_at, try_cast(datetime AS TIMESTAMP) AS datetime, try_cast(deviation AS DOUBLE) AS deviation,
  try_cast(direction_num AS INTEGER) AS direction_num, direction_text, try_cast(lat AS DOUBLE) AS lat,
  try_cast(lon AS DOUBLE) AS lon, route_short_name, try_cast(trip_end_time AS TIMESTAMP) AS trip_end_time,
  trip_headsign, try_cast(scheduled_trip_id AS BIGINT) AS scheduled_trip_id,
  try_cast(trip_start_time AS TIMESTAMP) AS trip_start_time, vehicle_id
FROM wide

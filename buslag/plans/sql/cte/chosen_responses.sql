-- Per shape, the latest response whose body is a JSON object holding an edges array.
SELECT shape_id, requested_at, body FROM (
  SELECT *, row_number() OVER (PARTITION BY shape_id ORDER BY requested_at DESC) AS rn
  FROM trace_responses
  WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT'
    AND coalesce(json_type(body::JSON, '$.edges') = 'ARRAY', false)
) WHERE rn = 1

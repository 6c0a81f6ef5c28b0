-- needs: chosen_responses
WITH parsed AS (
  SELECT shape_id, CASE WHEN json_valid(body) AND body <> '' THEN body END AS jb FROM trace_responses),
flags AS (
  SELECT shape_id, coalesce(json_type(jb) = 'OBJECT' AND json_type(jb, '$.edges') = 'ARRAY', false) AS ok
  FROM parsed),
per AS (SELECT shape_id, count(*) AS n_responses, count(*) FILTER (WHERE NOT ok) AS n_failed, bool_or(ok) AS has_edges
        FROM flags GROUP BY shape_id),
ids AS (SELECT shape_id FROM shapes UNION SELECT shape_id FROM trace_responses)
SELECT i.shape_id, i.shape_id IN (SELECT shape_id FROM shapes) AS in_shapes,
  coalesce(p.n_responses, 0) AS n_responses, coalesce(p.n_failed, 0) AS n_failed,
  coalesce(p.has_edges, false) AS has_edges,
  coalesce(json_type(c.body::JSON, '$.matched_points') = 'ARRAY', false) AS has_points,
  coalesce(json_array_length(c.body::JSON, '$.edges'), 0)::BIGINT AS n_edges
FROM ids i LEFT JOIN per p USING (shape_id) LEFT JOIN chosen_responses c USING (shape_id)

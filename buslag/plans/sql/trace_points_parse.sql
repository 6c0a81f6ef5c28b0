-- needs: chosen_responses
SELECT shape_id, i::INTEGER AS shape_pt_sequence,
  (p->>'lon')::DOUBLE AS lon, (p->>'lat')::DOUBLE AS lat,
  (p->>'distance_along_edge')::DOUBLE AS distance_along_edge,
  (p->>'distance_from_trace_point')::DOUBLE AS distance_from_trace_point,
  p->>'type' AS type, (p->>'edge_index')::BIGINT AS edge_index
FROM (SELECT shape_id, i, json_extract(body::JSON, '$.matched_points[' || i || ']') AS p
      FROM chosen_responses,
           range(coalesce(json_array_length(body::JSON, '$.matched_points'), 0)::BIGINT) AS t(i)
      WHERE json_type(body::JSON, '$.matched_points') = 'ARRAY')

-- needs: chosen_responses
-- One row per edge item of each chosen response.
SELECT shape_id, i::BIGINT AS edge_seq_num,
  CASE WHEN NOT any_names THEN ''
       WHEN json_type(e, '$.names') = 'ARRAY'
         THEN array_to_string(from_json(json_extract(e, '$.names'), '["VARCHAR"]'), ' / ')
  END AS names,
  (e->>'way_id')::BIGINT AS way_id,
  CASE WHEN json_type(e, '$.sign') IS NULL OR json_type(e, '$.sign') = 'NULL' THEN NULL
       ELSE json_extract(e, '$.sign')::VARCHAR END AS sign,
  (e->>'begin_heading')::DOUBLE AS begin_heading, (e->>'end_heading')::DOUBLE AS end_heading,
  (e->>'begin_shape_index')::BIGINT AS begin_shape_index, (e->>'end_shape_index')::BIGINT AS end_shape_index,
  (e->>'weighted_grade')::DOUBLE AS weighted_grade, (e->>'id')::BIGINT AS id,
  (e->>'speed')::INTEGER AS speed, (e->>'length')::DOUBLE AS length, e->>'road_class' AS road_class
FROM (
  SELECT shape_id, i, json_extract(body::JSON, '$.edges[' || i || ']') AS e,
    bool_or(json_type(json_extract(body::JSON, '$.edges[' || i || ']'), '$.names') IS NOT NULL
            AND json_type(json_extract(body::JSON, '$.edges[' || i || ']'), '$.names') <> 'NULL')
      OVER (PARTITION BY shape_id) AS any_names
  FROM chosen_responses, range(json_array_length(body::JSON, '$.edges')::BIGINT) AS t(i)
)

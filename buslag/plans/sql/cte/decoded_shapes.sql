-- needs: chosen_responses
-- Encoded polyline (precision 6, lat/lon zig-zag varint deltas) decoded to points.
SELECT shape_id, (pos // 2)::BIGINT AS shape_seq_num, lon_sum / 1e6 AS lon, lat_sum / 1e6 AS lat
FROM (
  SELECT shape_id, pos,
    sum(CASE WHEN pos % 2 = 0 THEN d ELSE 0 END) OVER (PARTITION BY shape_id ORDER BY pos) AS lat_sum,
    sum(CASE WHEN pos % 2 = 1 THEN d ELSE 0 END) OVER (PARTITION BY shape_id ORDER BY pos) AS lon_sum
  FROM (
    SELECT shape_id, pos,
      CASE WHEN v & 1 = 1 THEN -(v >> 1) - 1 ELSE v >> 1 END AS d
    FROM (
      SELECT shape_id, pos,
        list_sum(list_transform(range(length(tok)),
          lambda i: ((ascii(substr(tok, i + 1, 1)) - 63) & 31)::BIGINT << (5 * i)))::BIGINT AS v
      FROM (
        SELECT shape_id, unnest(toks) AS tok, unnest(range(len(toks))) AS pos
        FROM (SELECT shape_id, regexp_extract_all(json_extract_string(body::JSON, '$.shape'),
                                                  '[\x5F-\x7E]*[\x3F-\x5E]') AS toks
              FROM chosen_responses)
      )
    )
  )
) WHERE pos % 2 = 1

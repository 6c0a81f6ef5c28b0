-- Shape points with no stop within 10 * mrad degrees (planar, inclusive); mrad = 1.4629225933212967e-05.
SELECT DISTINCT shape_id, shape_pt_sequence, shape_pt_lon, shape_pt_lat
FROM shapes s
WHERE NOT EXISTS (
  SELECT 1 FROM stops t
  WHERE t.stop_lon IS NOT NULL AND t.stop_lat IS NOT NULL
    AND power(s.shape_pt_lon::DOUBLE - t.stop_lon::DOUBLE, 2) + power(s.shape_pt_lat::DOUBLE - t.stop_lat::DOUBLE, 2)
        <= power(10 * 1.4629225933212967e-05, 2))

-- needs: shape_lines
-- Shape length in km: consecutive point distances on the WGS84 ellipsoid, scaled at mid-latitude.
SELECT shape_id, coalesce(sum(sqrt(power(dlon * kx, 2) + power(dlat * ky, 2))), 0) / 1000.0 AS length_km
FROM (
  SELECT l.shape_id, dlon, dlat,
    6378137.0 / sqrt(1 - 0.0066943799901413165 * power(sin(radians(mlat)), 2)) * cos(radians(mlat)) * pi() / 180 AS kx,
    6378137.0 * (1 - 0.0066943799901413165)
      / power(1 - 0.0066943799901413165 * power(sin(radians(mlat)), 2), 1.5) * pi() / 180 AS ky
  FROM shape_lines l LEFT JOIN LATERAL (
    SELECT l.the_geom[i + 1].lon - l.the_geom[i].lon AS dlon, l.the_geom[i + 1].lat - l.the_geom[i].lat AS dlat,
           (l.the_geom[i + 1].lat + l.the_geom[i].lat) / 2 AS mlat
    FROM range(1, len(l.the_geom)) AS t(i)) s ON true
)
GROUP BY shape_id

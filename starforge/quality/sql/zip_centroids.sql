WITH points AS (
    SELECT DISTINCT zip, lat, lng FROM raw_geolocation
    WHERE zip IS NOT NULL AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
), centres AS (
    SELECT zip, count(*) AS points, median(lat) AS latitude, median(lng) AS longitude FROM points GROUP BY zip
)
SELECT zip, centres.points, latitude, longitude,
       count(*) FILTER (6371 * acos(least(1, greatest(-1, sin(radians(lat)) * sin(radians(latitude))
           + cos(radians(lat)) * cos(radians(latitude)) * cos(radians(lng - longitude))))) > 50) AS stray_points
FROM centres JOIN points USING (zip)
GROUP BY ALL

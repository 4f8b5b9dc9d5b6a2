-- The median position of each zip prefix's distinct usable points.
SELECT zip_code_prefix, count(*) AS point_count, median(lat) AS lat, median(lng) AS lng
FROM (SELECT DISTINCT geolocation_zip_code_prefix AS zip_code_prefix,
                      geolocation_lat AS lat, geolocation_lng AS lng
      FROM raw_geolocation)
WHERE zip_code_prefix IS NOT NULL AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
  AND NOT isnan(lat + lng)
GROUP BY zip_code_prefix

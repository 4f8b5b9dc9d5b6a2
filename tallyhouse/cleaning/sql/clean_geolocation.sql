-- Every point, with its city standardised and its state upper-cased but not trimmed.
SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng,
       lower(trim(geolocation_city, (FROM white_space))) AS geolocation_city,
       upper(geolocation_state) AS geolocation_state
FROM raw_geolocation

-- What becomes of each cleaned geolocation point when the warehouse is loaded.
SELECT *,
       CASE WHEN length(geolocation_state) > 2
                THEN 'too_long'
            ELSE 'loaded'
       END AS outcome
FROM clean_geolocation

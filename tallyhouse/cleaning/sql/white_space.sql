-- The characters that cleaning trims: Unicode white space and U+001C to U+001F.
SELECT string_agg(chr(point::INT), '') AS characters
FROM range(1, 12289) AS points(point)
WHERE regexp_full_match(chr(point::INT), '[\pZ\x09-\x0d\x1c-\x1f\x{85}]')

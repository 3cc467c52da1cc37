-- The Unicode White_Space characters.
SELECT string_agg(chr(code::INT), '') AS characters
FROM range(1, 12289) AS t(code)
WHERE regexp_matches(chr(code::INT), '[\pZ\x09-\x0D\x85]')

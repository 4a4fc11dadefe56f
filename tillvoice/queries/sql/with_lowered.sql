-- The rows of `texts` with their text in lower case. Full Unicode rules keep the dot of U+0130, and have
-- a sigma of their own for the end of a word.
SELECT
    *,
    coalesce(text, '')
        .replace(chr(304), 'i' || chr(775))
        .regexp_replace('([\p{Lu}\p{Ll}])Σ([^\p{Lu}\p{Ll}]|$)', '\1ς\2', 'g')
        .lower() AS lowered
FROM texts

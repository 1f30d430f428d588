-- uses: cleansed_fact_rows
WITH names AS (
    SELECT clean AS name, lower(clean) AS lowered, count(*) AS weight,
        list_sort(list_filter(string_split(lower(clean), ' '), lambda word: word <> '')) AS words,
        row_number() OVER (ORDER BY count(*) DESC, clean) AS position
    FROM cleansed_fact_rows WHERE clean <> '' GROUP BY clean
), alphabet AS (
    SELECT coalesce(string_agg(DISTINCT letter, ''), '') AS letters
    FROM (SELECT unnest(regexp_extract_all(lowered, '[^\x00-\x7f]')) AS letter FROM names)
), narrow AS (
    -- DuckDB counts edits in bytes, so the few non-ASCII characters take the places of the unused capitals.
    SELECT *, translate(lowered, (SELECT letters FROM alphabet), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS text FROM names
)
SELECT v.name AS variant_name, s.name AS suggested_name, v.weight AS variant_rows, s.weight AS suggested_rows,
    if(levenshtein(v.text, s.text) <= 2, 'typo', 'word_order') AS reason
FROM narrow v
JOIN narrow s ON s.position < v.position
WHERE v.words = s.words OR if(abs(length(v.text) - length(s.text)) <= 2, levenshtein(v.text, s.text) <= 2, false)
QUALIFY s.position = min(s.position) OVER (PARTITION BY v.name)

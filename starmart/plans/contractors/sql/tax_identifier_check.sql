WITH landed AS (
    SELECT column_name, tax_id, count(*) AS assignments, trim(tax_id, ' ') AS text,
        list_transform(string_split(upper(text), ''), lambda c: ascii(c) - if(c <= '9', 48, 65)) AS digits
    FROM (
        SELECT unnest(['partita_iva', 'codice_fiscale']) AS column_name, unnest([partita_iva, codice_fiscale]) AS tax_id
        FROM lt_incarichi_di_collaborazione
    )
    WHERE tax_id IS NOT NULL
    GROUP BY column_name, tax_id
)
SELECT column_name, tax_id, assignments, CASE
    WHEN regexp_full_match(text, '[0-9]{11}') AND text <> '00000000000' THEN if(
        list_sum(list_transform(digits, lambda d, i: if(i % 2 = 1, d, 2 * d // 10 + 2 * d % 10))) % 10 = 0,
        'valid', 'bad_check')
    WHEN regexp_full_match(text, '[0-9A-Za-z]{16}') AND column_name = 'codice_fiscale' THEN if(
        list_sum(list_transform(digits[:15], lambda d, i: if(i % 2 = 0, d,
            [1, 0, 5, 7, 9, 13, 15, 17, 19, 21, 2, 4, 18, 20, 11, 3, 6, 8, 12, 14, 16, 10, 22, 25, 24, 23][d + 1]
        ))) % 26 = digits[16],
        'valid', 'bad_check')
    ELSE 'bad_format' END AS status
FROM landed

-- The timestamp that the text column "date" names, or null.
CASE
    WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d( [0-2]\d:[0-5]\d:[0-5]\d)?|\d\d?/\d\d?/\d{4}')
        AND NOT contains(date, '0000')
    THEN try_strptime(date, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y'])
END

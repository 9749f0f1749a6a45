nullif(array_to_string(list_transform(
    regexp_extract_all($cell, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
    lambda word: CASE word[1] WHEN 'ß' THEN 'Ss' ELSE upper(word[1]) END || lower(word[2:])
), ''), '')

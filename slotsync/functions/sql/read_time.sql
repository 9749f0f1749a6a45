[CASE
    WHEN regexp_matches(spelled, '^0000-|/0000') THEN NULL
    WHEN regexp_full_match(spelled, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?')
    THEN try_strptime(
        replace(regexp_extract(spelled, '^.{10}(.\d\d:\d\d(:\d\d)?)?'), 'T', ' '),
        ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d'])
    WHEN regexp_full_match(spelled, '\d\d?/\d\d?/\d{4}( \d\d?:\d\d(:\d\d( [AP]M)?)?)?')
    THEN try_strptime(
        spelled, ['%m/%d/%Y %I:%M:%S %p', '%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M', '%m/%d/%Y'])
END FOR spelled IN [@trimmed($cell)]][1]

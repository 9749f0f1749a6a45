CASE WHEN regexp_full_match(@trimmed($cell), '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
     THEN try_cast(@trimmed($cell) AS DOUBLE) END

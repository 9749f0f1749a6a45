CASE WHEN regexp_full_match(@plain_id($cell), '[0-9]+')
     THEN coalesce(nullif(ltrim(@plain_id($cell), '0'), ''), '0') END

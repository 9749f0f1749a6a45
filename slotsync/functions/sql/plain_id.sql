nullif(regexp_replace(@trimmed($cell), '^(-?[0-9]+)\.0+$', '\1'), '')

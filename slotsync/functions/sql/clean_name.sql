[@title_case(tidy) FOR tidy IN [@trimmed(plain) FOR plain IN [replace($cell, '´', '')]]][1]

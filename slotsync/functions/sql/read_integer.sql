try_cast(trunc(@read_number($cell)) AS INTEGER)

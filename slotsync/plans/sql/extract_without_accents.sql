SELECT fetch_seq, replace(COLUMNS(* EXCLUDE (fetch_seq, slice_date)), '´', '') FROM appt_extract

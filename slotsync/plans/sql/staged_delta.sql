-- uses: change_delta
SELECT * EXCLUDE change_type FROM change_delta
WHERE last_modified_date BETWEEN TIMESTAMP '2024-12-06' AND TIMESTAMP '2024-12-17'

-- uses: warehouse_merge
SELECT * EXCLUDE action FROM warehouse_merge

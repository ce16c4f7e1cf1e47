{{trips_through_csv}}
ORDER BY row_no
LIMIT 50000

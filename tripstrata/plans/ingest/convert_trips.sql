{{trips_through_csv}}

SELECT * REPLACE (
    nullif(hvfhs_license_num, '') AS hvfhs_license_num,
    if(isnan(trip_miles), NULL, trip_miles) AS trip_miles,
    if(isnan(base_passenger_fare), NULL, base_passenger_fare) AS base_passenger_fare,
    if(isnan(latitude), NULL, latitude) AS latitude,
    if(isnan(longitude), NULL, longitude) AS longitude,
    if(isnan(speed), NULL, speed) AS speed,
    nullif(dispatch_note, '') AS dispatch_note
)
FROM trip_records

SELECT * FROM green_trips

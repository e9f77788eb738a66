-- Temperature and precipitation of every dated weather line.
SELECT * EXCLUDE (snow, visibility, wind_speed) FROM weather_readings

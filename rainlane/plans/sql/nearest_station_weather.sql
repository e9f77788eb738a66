-- Every city-day's weather at the nearest station, found by trying all stations.
WITH places AS (
    SELECT city, state, lat, lng
    FROM demographics
    WHERE isfinite(lat + lng) AND abs(lat) <= 90 AND abs(lng) <= 180
    QUALIFY row_number() OVER (PARTITION BY city, state ORDER BY lat, lng) = 1
), nearest AS (
    SELECT p.city, p.state, best.*
    FROM places p, LATERAL (
        SELECT station, 2 * 6371 * asin(sqrt(least(1,
            sin(radians(s.lat - p.lat) / 2) ^ 2
            + cos(radians(p.lat)) * cos(radians(s.lat)) * sin(radians(s.lng - p.lng) / 2) ^ 2))) AS distance_km
        FROM stations s
        WHERE isfinite(s.lat + s.lng) AND abs(s.lat) <= 90 AND abs(s.lng) <= 180
        ORDER BY distance_km, station
        LIMIT 1
    ) best
), station_days AS (
    SELECT station, date, temperature, precipitation
    FROM load_station_weather
    QUALIFY line_no = min(line_no) OVER (PARTITION BY station, date)
)
SELECT city, state, date, accident_count, station, distance_km, temperature, precipitation
FROM city_day_counts
LEFT JOIN nearest USING (city, state)
LEFT JOIN station_days USING (station, date)

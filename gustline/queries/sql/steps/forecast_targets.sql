WITH reach AS (SELECT *, unnest([24, 48, 72]) AS ahead FROM wind_station_hourly)
SELECT h.station_id, h.hour_start, h.mean_speed_ms,
    max(later.mean_speed_ms) FILTER (ahead = 24) AS target_24,
    max(later.mean_speed_ms) FILTER (ahead = 48) AS target_48,
    max(later.mean_speed_ms) FILTER (ahead = 72) AS target_72
FROM reach h
LEFT JOIN wind_station_hourly later
    ON later.station_id = h.station_id AND later.hour_start = h.hour_start + to_hours(ahead)
GROUP BY ALL

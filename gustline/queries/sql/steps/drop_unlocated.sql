SELECT * EXCLUDE (release, written_usaf, written_wban)
FROM station_releases
WHERE release = 'current' AND station_id IS NOT NULL AND latitude + longitude IS NOT NULL

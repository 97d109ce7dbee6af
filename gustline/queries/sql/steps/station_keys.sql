SELECT written_usaf AS usaf, written_wban AS wban, station_id
FROM station_releases
WHERE release = 'current'

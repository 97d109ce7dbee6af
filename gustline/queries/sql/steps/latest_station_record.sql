SELECT * EXCLUDE (release, in_scope) FROM chosen_stations WHERE release = 'current'

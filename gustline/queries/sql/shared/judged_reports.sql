-- Decoded reports with each measurement's value, flag and range as a record.
SELECT *, {
    'direction': {'value': wind_direction_deg, 'flag': wind_direction_qc,
        'plausible': wind_direction_deg BETWEEN 0 AND 360},
    'speed': {'value': wind_speed_ms, 'flag': wind_speed_qc,
        'plausible': wind_speed_ms BETWEEN 0 AND 90},
    'temperature': {'value': temperature_c, 'flag': temperature_qc,
        'plausible': temperature_c BETWEEN -93.2 AND 61.8},
    'dew_point': {'value': dew_point_c, 'flag': dew_point_qc,
        'plausible': dew_point_c BETWEEN -98.2 AND 36.8},
    'visibility': {'value': visibility_m, 'flag': visibility_qc, 'plausible': visibility_m >= 0},
    'ceiling': {'value': ceiling_height_m, 'flag': ceiling_qc, 'plausible': ceiling_height_m >= 0},
    'pressure': {'value': sea_level_pressure_hpa, 'flag': pressure_qc,
        'plausible': sea_level_pressure_hpa BETWEEN 860 AND 1090}
} AS m
FROM decoded_reports

WITH clean AS (
    SELECT reading_id, unit_id, cycle, read_at, preset_1, preset_2,
           CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END AS temp_c,
           CASE WHEN isnan(pressure_kpa) THEN NULL ELSE pressure_kpa END AS pressure_kpa,
           CASE WHEN isnan(vib_x) THEN NULL ELSE vib_x END AS vib_x,
           CASE WHEN isnan(vib_y) THEN NULL ELSE vib_y END AS vib_y,
           CASE WHEN isnan(vib_z) THEN NULL ELSE vib_z END AS vib_z,
           CASE WHEN isnan(freq_hz) THEN NULL ELSE freq_hz END AS freq_hz,
           rpm, fail, note, source_file, sheet_row, ingested_at
    FROM (SELECT *, row_number() OVER (PARTITION BY unit_id, cycle
                                       ORDER BY ingested_at DESC, reading_id DESC) AS rn
          FROM readings) r
    WHERE rn = 1
)
SELECT * FROM clean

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
),
thresholds AS (
    SELECT quantile_cont(temp_c, 0.85) AS t_temp_c,
           quantile_cont(pressure_kpa, 0.85) AS t_pressure_kpa,
           quantile_cont(vib_x, 0.85) AS t_vib_x,
           quantile_cont(vib_y, 0.85) AS t_vib_y,
           quantile_cont(vib_z, 0.85) AS t_vib_z,
           quantile_cont(freq_hz, 0.85) AS t_freq_hz
    FROM clean
)
SELECT reading_id, coalesce(temp_c >= t.t_temp_c, false) AS FLAG_temp_c,
           coalesce(pressure_kpa >= t.t_pressure_kpa, false) AS FLAG_pressure_kpa,
           coalesce(vib_x >= t.t_vib_x, false) AS FLAG_vib_x,
           coalesce(vib_y >= t.t_vib_y, false) AS FLAG_vib_y,
           coalesce(vib_z >= t.t_vib_z, false) AS FLAG_vib_z,
           coalesce(freq_hz >= t.t_freq_hz, false) AS FLAG_freq_hz,
       CAST(coalesce(temp_c >= t.t_temp_c, false) AS INTEGER) + CAST(coalesce(pressure_kpa >= t.t_pressure_kpa, false) AS INTEGER) + CAST(coalesce(vib_x >= t.t_vib_x, false) AS INTEGER) + CAST(coalesce(vib_y >= t.t_vib_y, false) AS INTEGER) + CAST(coalesce(vib_z >= t.t_vib_z, false) AS INTEGER) + CAST(coalesce(freq_hz >= t.t_freq_hz, false) AS INTEGER) AS N_equip_feats_abv_85_pct
FROM clean CROSS JOIN thresholds t

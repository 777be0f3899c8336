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
SELECT f.source_file, f.n_rows, f.n_rows - f.n_ids AS n_repeats,
       coalesce(d.n_superseded, 0) AS n_superseded, coalesce(d.n_no_sensor, 0) AS n_no_sensor,
       coalesce(d.n_nan, 0) AS n_nan, coalesce(d.n_null_preset, 0) AS n_null_preset,
       coalesce(d.n_unknown_regime, 0) AS n_unknown_regime
FROM (SELECT source_file, count(*) AS n_rows, count(DISTINCT reading_id) AS n_ids FROM readings GROUP BY source_file) f
LEFT JOIN (
  SELECT r.source_file,
         count(*) FILTER (WHERE c.reading_id IS NULL) AS n_superseded,
         count(*) FILTER (WHERE (temp_c IS NULL OR isnan(temp_c)) AND (pressure_kpa IS NULL OR isnan(pressure_kpa)) AND (vib_x IS NULL OR isnan(vib_x)) AND (vib_y IS NULL OR isnan(vib_y)) AND (vib_z IS NULL OR isnan(vib_z)) AND (freq_hz IS NULL OR isnan(freq_hz))) AS n_no_sensor,
         CAST(sum(CAST(coalesce(isnan(temp_c), false) AS INTEGER) + CAST(coalesce(isnan(pressure_kpa), false) AS INTEGER) + CAST(coalesce(isnan(vib_x), false) AS INTEGER) + CAST(coalesce(isnan(vib_y), false) AS INTEGER) + CAST(coalesce(isnan(vib_z), false) AS INTEGER) + CAST(coalesce(isnan(freq_hz), false) AS INTEGER)) AS BIGINT) AS n_nan,
         count(*) FILTER (WHERE r.preset_1 IS NULL OR r.preset_2 IS NULL) AS n_null_preset,
         count(*) FILTER (WHERE r.preset_1 IS NOT NULL AND r.preset_2 IS NOT NULL AND p.regime_id IS NULL) AS n_unknown_regime
  FROM (SELECT DISTINCT ON (reading_id) * FROM readings) r
  LEFT JOIN (SELECT reading_id FROM clean) c ON r.reading_id = c.reading_id
  LEFT JOIN presets p ON r.preset_1 = p.preset_1 AND r.preset_2 = p.preset_2
  GROUP BY r.source_file) d ON f.source_file = d.source_file

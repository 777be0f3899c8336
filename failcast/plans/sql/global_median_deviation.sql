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
rowf AS (
    SELECT *, coalesce(temp_c, 0) + coalesce(pressure_kpa, 0) + coalesce(vib_x, 0) + coalesce(vib_y, 0) + coalesce(vib_z, 0) + coalesce(freq_hz, 0) AS Sum_of_variables,
           greatest(temp_c, pressure_kpa, vib_x, vib_y, vib_z, freq_hz) AS Max_value_among_feat,
           CAST(temp_c IS NOT NULL AS INTEGER) + CAST(pressure_kpa IS NOT NULL AS INTEGER) + CAST(vib_x IS NOT NULL AS INTEGER) + CAST(vib_y IS NOT NULL AS INTEGER) + CAST(vib_z IS NOT NULL AS INTEGER) + CAST(freq_hz IS NOT NULL AS INTEGER) AS _n
    FROM clean
),
rowstd AS (
    SELECT *, CASE WHEN _n > 0 THEN sqrt((coalesce((temp_c - Sum_of_variables / _n) * (temp_c - Sum_of_variables / _n), 0) + coalesce((pressure_kpa - Sum_of_variables / _n) * (pressure_kpa - Sum_of_variables / _n), 0) + coalesce((vib_x - Sum_of_variables / _n) * (vib_x - Sum_of_variables / _n), 0) + coalesce((vib_y - Sum_of_variables / _n) * (vib_y - Sum_of_variables / _n), 0) + coalesce((vib_z - Sum_of_variables / _n) * (vib_z - Sum_of_variables / _n), 0) + coalesce((freq_hz - Sum_of_variables / _n) * (freq_hz - Sum_of_variables / _n), 0)) / _n) END AS Std_equip_features
    FROM rowf
),
gmed AS (SELECT median(Sum_of_variables) AS m FROM rowstd),
rmed AS (
    SELECT preset_1, preset_2, median(Sum_of_variables) AS m
    FROM rowstd WHERE preset_1 IS NOT NULL AND preset_2 IS NOT NULL
    GROUP BY preset_1, preset_2
)
SELECT reading_id, Sum_of_variables, g.m AS Median_Sum_of_variables, Sum_of_variables - g.m AS Diff_Median_Sum_of_variables FROM rowstd CROSS JOIN gmed g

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
roll1 AS (
    SELECT *,
           Sum_of_variables - lag(Sum_of_variables) OVER (w) AS Diff_Sum_of_variables,
           CASE WHEN count(Sum_of_variables) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) >= 2
                THEN avg(Sum_of_variables) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) END AS Sum_of_variables_MA,
           CASE WHEN count(Sum_of_variables) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) >= 2
                THEN stddev_samp(Sum_of_variables) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS Sum_of_variables_std,
           CAST(lead(fail) OVER (w) AS INTEGER) AS next_fail
    FROM rowstd
    WINDOW w AS (PARTITION BY unit_id ORDER BY cycle)
),
roll AS (
    SELECT *,
           CASE WHEN count(Diff_Sum_of_variables) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) >= 2
                THEN sum(Diff_Sum_of_variables) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) END AS Diff_acum_Sum_of_variables,
           CASE WHEN fail THEN 1 ELSE next_fail END AS Verge_of_failing
    FROM roll1
    WINDOW w AS (PARTITION BY unit_id ORDER BY cycle)
),
thresholds AS (
    SELECT quantile_cont(temp_c, 0.85) AS t_temp_c,
           quantile_cont(pressure_kpa, 0.85) AS t_pressure_kpa,
           quantile_cont(vib_x, 0.85) AS t_vib_x,
           quantile_cont(vib_y, 0.85) AS t_vib_y,
           quantile_cont(vib_z, 0.85) AS t_vib_z,
           quantile_cont(freq_hz, 0.85) AS t_freq_hz
    FROM clean
),
gmed AS (SELECT median(Sum_of_variables) AS m FROM rowstd),
rmed AS (
    SELECT preset_1, preset_2, median(Sum_of_variables) AS m
    FROM rowstd WHERE preset_1 IS NOT NULL AND preset_2 IS NOT NULL
    GROUP BY preset_1, preset_2
),
feat AS (
    SELECT r.reading_id, r.unit_id, r.cycle, r.preset_1, r.preset_2, r.fail,
           r.Verge_of_failing, r.Sum_of_variables, r.Diff_Sum_of_variables,
           r.Diff_acum_Sum_of_variables, r.Sum_of_variables_MA, r.Sum_of_variables_std,
           g.m AS Median_Sum_of_variables, r.Sum_of_variables - g.m AS Diff_Median_Sum_of_variables,
           rm.m AS Median_Sum_of_variables_Preset,
           r.Sum_of_variables - rm.m AS Diff_Median_Sum_of_variables_Preset,
           r.Max_value_among_feat, r.Std_equip_features,
           coalesce(temp_c >= t.t_temp_c, false) AS FLAG_temp_c,
           coalesce(pressure_kpa >= t.t_pressure_kpa, false) AS FLAG_pressure_kpa,
           coalesce(vib_x >= t.t_vib_x, false) AS FLAG_vib_x,
           coalesce(vib_y >= t.t_vib_y, false) AS FLAG_vib_y,
           coalesce(vib_z >= t.t_vib_z, false) AS FLAG_vib_z,
           coalesce(freq_hz >= t.t_freq_hz, false) AS FLAG_freq_hz,
           CAST(coalesce(temp_c >= t.t_temp_c, false) AS INTEGER) + CAST(coalesce(pressure_kpa >= t.t_pressure_kpa, false) AS INTEGER) + CAST(coalesce(vib_x >= t.t_vib_x, false) AS INTEGER) + CAST(coalesce(vib_y >= t.t_vib_y, false) AS INTEGER) + CAST(coalesce(vib_z >= t.t_vib_z, false) AS INTEGER) + CAST(coalesce(freq_hz >= t.t_freq_hz, false) AS INTEGER) AS N_equip_feats_abv_85_pct
    FROM roll r CROSS JOIN gmed g CROSS JOIN thresholds t
    LEFT JOIN rmed rm ON r.preset_1 = rm.preset_1 AND r.preset_2 = rm.preset_2
),
mim AS (
    SELECT reading_id, Verge_of_failing, Sum_of_variables, coalesce(Sum_of_variables_MA, -1.0) AS Sum_of_variables_MA,
           N_equip_feats_abv_85_pct, Max_value_among_feat, coalesce(Sum_of_variables_std, -1.0) AS Sum_of_variables_std,
           Diff_Median_Sum_of_variables_Preset, Diff_Median_Sum_of_variables
    FROM feat
),
mim2 AS (
    SELECT *, (Verge_of_failing IS NOT NULL AND Sum_of_variables IS NOT NULL AND Max_value_among_feat IS NOT NULL
               AND Diff_Median_Sum_of_variables_Preset IS NOT NULL AND Diff_Median_Sum_of_variables IS NOT NULL) AS eligible
    FROM mim
)
SELECT reading_id, x, CASE WHEN Verge_of_failing = 1 THEN 1.0 - x ELSE x END AS weight
FROM mim2 CROSS JOIN (VALUES (0.0), (0.25), (0.5), (0.75)) AS xs(x)
WHERE eligible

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
gmed AS (SELECT median(Sum_of_variables) AS m FROM rowstd),
rmed AS (
    SELECT preset_1, preset_2, median(Sum_of_variables) AS m
    FROM rowstd WHERE preset_1 IS NOT NULL AND preset_2 IS NOT NULL
    GROUP BY preset_1, preset_2
),
mt AS (SELECT * FROM model_terms WHERE model_id = 2605020001),
mth AS (
    SELECT max(CASE WHEN kind = 'threshold' AND name = 'temp_c' THEN threshold END) AS t_temp_c, max(CASE WHEN kind = 'threshold' AND name = 'pressure_kpa' THEN threshold END) AS t_pressure_kpa, max(CASE WHEN kind = 'threshold' AND name = 'vib_x' THEN threshold END) AS t_vib_x, max(CASE WHEN kind = 'threshold' AND name = 'vib_y' THEN threshold END) AS t_vib_y, max(CASE WHEN kind = 'threshold' AND name = 'vib_z' THEN threshold END) AS t_vib_z, max(CASE WHEN kind = 'threshold' AND name = 'freq_hz' THEN threshold END) AS t_freq_hz,
           max(CASE WHEN kind = 'intercept' THEN weight END) AS b,
           max(CASE WHEN kind = 'feature' AND position = 1 THEN center END) AS c1, max(CASE WHEN kind = 'feature' AND position = 1 THEN scale END) AS s1, max(CASE WHEN kind = 'feature' AND position = 1 THEN weight END) AS w1, max(CASE WHEN kind = 'feature' AND position = 2 THEN center END) AS c2, max(CASE WHEN kind = 'feature' AND position = 2 THEN scale END) AS s2, max(CASE WHEN kind = 'feature' AND position = 2 THEN weight END) AS w2, max(CASE WHEN kind = 'feature' AND position = 3 THEN center END) AS c3, max(CASE WHEN kind = 'feature' AND position = 3 THEN scale END) AS s3, max(CASE WHEN kind = 'feature' AND position = 3 THEN weight END) AS w3, max(CASE WHEN kind = 'feature' AND position = 4 THEN center END) AS c4, max(CASE WHEN kind = 'feature' AND position = 4 THEN scale END) AS s4, max(CASE WHEN kind = 'feature' AND position = 4 THEN weight END) AS w4, max(CASE WHEN kind = 'feature' AND position = 5 THEN center END) AS c5, max(CASE WHEN kind = 'feature' AND position = 5 THEN scale END) AS s5, max(CASE WHEN kind = 'feature' AND position = 5 THEN weight END) AS w5, max(CASE WHEN kind = 'feature' AND position = 6 THEN center END) AS c6, max(CASE WHEN kind = 'feature' AND position = 6 THEN scale END) AS s6, max(CASE WHEN kind = 'feature' AND position = 6 THEN weight END) AS w6, max(CASE WHEN kind = 'feature' AND position = 7 THEN center END) AS c7, max(CASE WHEN kind = 'feature' AND position = 7 THEN scale END) AS s7, max(CASE WHEN kind = 'feature' AND position = 7 THEN weight END) AS w7
    FROM mt
),
sfeat AS (
    SELECT r.reading_id, r.unit_id, r.cycle, r.read_at, r.Verge_of_failing, r.Sum_of_variables,
           coalesce(r.Sum_of_variables_MA, -1.0) AS Sum_of_variables_MA,
           CAST(coalesce(temp_c >= t.t_temp_c, false) AS INTEGER) + CAST(coalesce(pressure_kpa >= t.t_pressure_kpa, false) AS INTEGER) + CAST(coalesce(vib_x >= t.t_vib_x, false) AS INTEGER) + CAST(coalesce(vib_y >= t.t_vib_y, false) AS INTEGER) + CAST(coalesce(vib_z >= t.t_vib_z, false) AS INTEGER) + CAST(coalesce(freq_hz >= t.t_freq_hz, false) AS INTEGER) AS N_equip_feats_abv_85_pct,
           r.Max_value_among_feat, coalesce(r.Sum_of_variables_std, -1.0) AS Sum_of_variables_std,
           r.Sum_of_variables - rm.m AS Diff_Median_Sum_of_variables_Preset,
           r.Sum_of_variables - g.m AS Diff_Median_Sum_of_variables
    FROM roll r CROSS JOIN gmed g CROSS JOIN mth t
    LEFT JOIN rmed rm ON r.preset_1 = rm.preset_1 AND r.preset_2 = rm.preset_2
),
scored AS (
    SELECT s.*, t.b + t.w1 * (s.Sum_of_variables - t.c1) / t.s1 + t.w2 * (s.Sum_of_variables_MA - t.c2) / t.s2 + t.w3 * (s.N_equip_feats_abv_85_pct - t.c3) / t.s3 + t.w4 * (s.Max_value_among_feat - t.c4) / t.s4 + t.w5 * (s.Sum_of_variables_std - t.c5) / t.s5 + t.w6 * (s.Diff_Median_Sum_of_variables_Preset - t.c6) / t.s6 + t.w7 * (s.Diff_Median_Sum_of_variables - t.c7) / t.s7 AS margin
    FROM sfeat s CROSS JOIN mth t
),
pred AS (
    SELECT *, CAST(margin > 0 AS INTEGER) AS PRED,
           CASE WHEN margin IS NOT NULL THEN 1 / (1 + exp(-margin)) END AS prob_pos
    FROM scored
)
SELECT unit_id, reading_id, cycle, read_at, prob_pos FROM (
  SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY cycle DESC) AS rn FROM pred) x
WHERE rn = 1 AND PRED = 1

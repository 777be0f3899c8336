WITH x AS (SELECT 1)
SELECT t.model_id, t.n_features, (t.n_features = 7 AND t.npos = 7 AND t.nok = 7) AS positions_ok,
       t.n_intercepts, t.n_thresholds, coalesce(h.has, false) AS has_medians,
       (t.n_features = 7 AND t.npos = 7 AND t.nok = 7) AND t.n_intercepts = 1 AND t.n_thresholds = 6 AND coalesce(h.has, false) AS usable
FROM (SELECT model_id, count(*) FILTER (WHERE kind = 'feature') AS n_features,
             count(DISTINCT CASE WHEN kind = 'feature' THEN position END) AS npos,
             count(*) FILTER (WHERE kind = 'feature' AND ((position = 1 AND name = 'Sum_of_variables') OR (position = 2 AND name = 'Sum_of_variables_MA') OR (position = 3 AND name = 'N_equip_feats_abv_85_pct') OR (position = 4 AND name = 'Max_value_among_feat') OR (position = 5 AND name = 'Sum_of_variables_std') OR (position = 6 AND name = 'Diff_Median_Sum_of_variables_Preset') OR (position = 7 AND name = 'Diff_Median_Sum_of_variables'))) AS nok,
             count(*) FILTER (WHERE kind = 'intercept') AS n_intercepts,
             count(*) FILTER (WHERE kind = 'threshold' AND name IN ('temp_c', 'pressure_kpa', 'vib_x', 'vib_y', 'vib_z', 'freq_hz')) AS n_thresholds
      FROM model_terms GROUP BY model_id) t
LEFT JOIN (SELECT DISTINCT model_id, true AS has FROM model_medians WHERE preset_1 IS NULL AND preset_2 IS NULL) h
  ON t.model_id = h.model_id

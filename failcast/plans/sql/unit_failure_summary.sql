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
runs AS (
    SELECT unit_id, cycle, read_at, fail,
           row_number() OVER (PARTITION BY unit_id ORDER BY cycle) - row_number() OVER (PARTITION BY unit_id, fail ORDER BY cycle) AS grp
    FROM clean
),
episodes AS (
    SELECT unit_id, min(cycle) AS start_cycle, max(cycle) AS end_cycle, count(*) AS n_readings,
           arg_min(read_at, cycle) AS started_at, arg_max(read_at, cycle) AS ended_at
    FROM runs WHERE fail GROUP BY unit_id, grp
)
SELECT c.unit_id, count(*) AS n_readings, count(*) FILTER (WHERE fail) AS n_failing,
       count(*) FILTER (WHERE fail IS NULL) AS n_fail_unknown,
       coalesce(max(e.n), 0) AS n_episodes, min(cycle) AS first_cycle, max(cycle) AS last_cycle,
       arg_min(read_at, cycle) AS first_read_at, arg_max(read_at, cycle) AS last_read_at
FROM clean c LEFT JOIN (SELECT unit_id, count(*) AS n FROM episodes GROUP BY unit_id) e ON c.unit_id = e.unit_id
GROUP BY c.unit_id

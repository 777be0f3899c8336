WITH x AS (SELECT 1)
SELECT model_id, count(target) AS n_rows, count(DISTINCT target) AS n_classes, count(DISTINCT target) = 2 AS is_binary
FROM scored_readings GROUP BY model_id

WITH ev AS (
    SELECT model_id, target, prob_pos FROM scored_readings
    WHERE target IS NOT NULL AND prob_pos IS NOT NULL
      AND model_id IN (SELECT model_id FROM scored_readings WHERE target IS NOT NULL AND prob_pos IS NOT NULL
                       GROUP BY model_id HAVING count(DISTINCT target) = 2)
),
cm AS (
    SELECT model_id,
           count(*) FILTER (WHERE target = 0 AND NOT prob_pos > 0.5) AS tn,
           count(*) FILTER (WHERE target = 0 AND prob_pos > 0.5) AS fp,
           count(*) FILTER (WHERE target = 1 AND NOT prob_pos > 0.5) AS fn,
           count(*) FILTER (WHERE target = 1 AND prob_pos > 0.5) AS tp
    FROM ev GROUP BY model_id
),
prf AS (
    SELECT model_id, p AS precision, r AS recall,
           CASE WHEN p + r <> 0 THEN 2 * p * r / (p + r) END AS f1
    FROM (SELECT model_id,
                 CASE WHEN tp + fp > 0 THEN CAST(tp AS DOUBLE) / (tp + fp) END AS p,
                 CASE WHEN tp + fn > 0 THEN CAST(tp AS DOUBLE) / (tp + fn) END AS r
          FROM cm) x
)
SELECT * FROM cm

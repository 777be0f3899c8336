WITH ev AS (
    SELECT model_id, target, prob_pos FROM scored_readings
    WHERE target IS NOT NULL AND prob_pos IS NOT NULL
      AND model_id IN (SELECT model_id FROM scored_readings WHERE target IS NOT NULL AND prob_pos IS NOT NULL
                       GROUP BY model_id HAVING count(DISTINCT target) = 2)
),
bys AS (
    SELECT model_id, prob_pos, count(*) FILTER (WHERE target = 1) AS n1, count(*) FILTER (WHERE target = 0) AS n0
    FROM ev GROUP BY model_id, prob_pos
),
auc AS (
    SELECT model_id, sum(n1 * (coalesce(below0, 0) + 0.5 * n0)) / (CAST(sum(n1) AS DOUBLE) * sum(n0)) AS auc
    FROM (SELECT *, sum(n0) OVER (PARTITION BY model_id ORDER BY prob_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below0
          FROM bys) s
    GROUP BY model_id
)
SELECT * FROM auc

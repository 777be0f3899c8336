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
),
cum AS (
    SELECT model_id, prob_pos,
           sum(n1) OVER (PARTITION BY model_id ORDER BY prob_pos DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
           sum(n0) OVER (PARTITION BY model_id ORDER BY prob_pos DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp
    FROM bys
),
tot AS (SELECT model_id, count(*) FILTER (WHERE target = 1) AS P, count(*) FILTER (WHERE target = 0) AS N FROM ev GROUP BY model_id)
SELECT model_id, threshold, tp, fp, precision, recall,
       CASE WHEN precision + recall <> 0 THEN 2 * precision * recall / (precision + recall) END AS f1
FROM (SELECT c.model_id, c.prob_pos AS threshold, CAST(c.tp AS BIGINT) AS tp, CAST(c.fp AS BIGINT) AS fp,
             CAST(c.tp AS DOUBLE) / (c.tp + c.fp) AS precision,
             CASE WHEN t.P > 0 THEN CAST(c.tp AS DOUBLE) / t.P END AS recall
      FROM cum c JOIN tot t ON c.model_id = t.model_id) x

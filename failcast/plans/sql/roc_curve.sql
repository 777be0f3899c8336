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
SELECT model_id, CAST(point AS INTEGER) AS point, threshold, fpr, tpr FROM (
  SELECT k.model_id, row_number() OVER (PARTITION BY k.model_id ORDER BY k.prob_pos DESC) AS point,
         k.prob_pos AS threshold, CAST(k.fp AS DOUBLE) / t.N AS fpr, CAST(k.tp AS DOUBLE) / t.P AS tpr
  FROM (SELECT * FROM (
          SELECT *, lag(fp) OVER w AS pfp, lag(tp) OVER w AS ptp, lead(fp) OVER w AS nfp, lead(tp) OVER w AS ntp
          FROM cum WINDOW w AS (PARTITION BY model_id ORDER BY prob_pos DESC)) q
        WHERE NOT (pfp IS NOT NULL AND nfp IS NOT NULL AND fp - pfp = nfp - fp AND tp - ptp = ntp - tp)) k
  JOIN tot t ON k.model_id = t.model_id
  UNION ALL
  SELECT model_id, 0, NULL, 0.0, 0.0 FROM tot) z

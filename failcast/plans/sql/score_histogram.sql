WITH ev AS (
    SELECT model_id, target, prob_pos FROM scored_readings
    WHERE target IS NOT NULL AND prob_pos IS NOT NULL
      AND model_id IN (SELECT model_id FROM scored_readings WHERE target IS NOT NULL AND prob_pos IS NOT NULL
                       GROUP BY model_id HAVING count(DISTINCT target) = 2)
)
SELECT g.model_id, g.target, CAST(g.bin AS INTEGER) AS bin, g.lo + (g.bin - 1) * g.w AS bin_lo, g.lo + g.bin * g.w AS bin_hi,
       coalesce(c.n, 0) AS n, coalesce(c.n, 0) / (g.cnt * g.w) AS density
FROM (SELECT r.*, b.bin FROM (
        SELECT model_id, target, count(*) AS cnt,
               CASE WHEN min(prob_pos) = max(prob_pos) THEN min(prob_pos) - 0.5 ELSE min(prob_pos) END AS lo,
               (CASE WHEN min(prob_pos) = max(prob_pos) THEN max(prob_pos) + 0.5 ELSE max(prob_pos) END
                - CASE WHEN min(prob_pos) = max(prob_pos) THEN min(prob_pos) - 0.5 ELSE min(prob_pos) END) / 25 AS w
        FROM ev GROUP BY model_id, target) r
      CROSS JOIN (SELECT range AS bin FROM range(1, 26)) b) g
LEFT JOIN (
  SELECT e.model_id, e.target,
         least(greatest(CASE WHEN e.prob_pos < r.lo + (k0 - 1) * r.w THEN k0 - 1
                             WHEN e.prob_pos >= r.lo + k0 * r.w THEN k0 + 1 ELSE k0 END, 1), 25) AS bin,
         count(*) AS n
  FROM (SELECT *, CAST(floor((prob_pos - lo) / w) AS BIGINT) + 1 AS k0 FROM ev
        JOIN (SELECT model_id AS mid, target AS tg,
                     CASE WHEN min(prob_pos) = max(prob_pos) THEN min(prob_pos) - 0.5 ELSE min(prob_pos) END AS lo,
                     (CASE WHEN min(prob_pos) = max(prob_pos) THEN max(prob_pos) + 0.5 ELSE max(prob_pos) END
                      - CASE WHEN min(prob_pos) = max(prob_pos) THEN min(prob_pos) - 0.5 ELSE min(prob_pos) END) / 25 AS w
              FROM ev GROUP BY model_id, target) rr ON ev.model_id = rr.mid AND ev.target = rr.tg) e
  JOIN (SELECT model_id, target,
               CASE WHEN min(prob_pos) = max(prob_pos) THEN min(prob_pos) - 0.5 ELSE min(prob_pos) END AS lo,
               (CASE WHEN min(prob_pos) = max(prob_pos) THEN max(prob_pos) + 0.5 ELSE max(prob_pos) END
                - CASE WHEN min(prob_pos) = max(prob_pos) THEN min(prob_pos) - 0.5 ELSE min(prob_pos) END) / 25 AS w
        FROM ev GROUP BY model_id, target) r ON e.model_id = r.model_id AND e.target = r.target
  GROUP BY 1, 2, 3) c
ON g.model_id = c.model_id AND g.target = c.target AND g.bin = c.bin

WITH x AS (SELECT 1)
SELECT score_id, model_id, prob_pos FROM scored_readings WHERE target = 1 AND prob_pos IS NOT NULL

WITH x AS (SELECT 1)
SELECT model_id, kind, name, position, center, scale, weight, threshold FROM model_terms

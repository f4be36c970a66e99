-- Distinct ids per kind in training, hold-out, both and either.
WITH r AS (
    SELECT trim(user_id) AS user_id, trim(business_id) AS business_id,
           max(TRY_CAST(trim(stars) AS DOUBLE)) AS stars
    FROM ratings_train
    WHERE trim(user_id) <> '' AND trim(business_id) <> ''
      AND trim(user_id) <> 'user_id' AND trim(business_id) <> 'business_id'
      AND regexp_full_match(trim(stars), '[0-9]+(\.[0-9]+)?')
      AND TRY_CAST(trim(stars) AS DOUBLE) BETWEEN 1 AND 5
    GROUP BY 1, 2
),
q AS (
    SELECT DISTINCT trim(user_id) AS user_id, trim(business_id) AS business_id
    FROM ratings_holdout
    WHERE trim(user_id) <> '' AND trim(business_id) <> ''
      AND trim(user_id) <> 'user_id' AND trim(business_id) <> 'business_id'
),
ids AS (
    SELECT 'user' AS kind, user_id AS id, true AS t, false AS h FROM r
    UNION ALL SELECT 'user', user_id, false, true FROM q
    UNION ALL SELECT 'business', business_id, true, false FROM r
    UNION ALL SELECT 'business', business_id, false, true FROM q
),
u AS (SELECT kind, id, bool_or(t) AS t, bool_or(h) AS h FROM ids GROUP BY 1, 2)
SELECT kind, count(*) FILTER (WHERE t) AS train, count(*) FILTER (WHERE h) AS holdout,
       count(*) FILTER (WHERE t AND h) AS both, count(*) AS "all"
FROM u GROUP BY 1

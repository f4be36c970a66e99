-- Global mean, user mean or the midpoint of user and business means.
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
um AS (SELECT user_id, avg(stars) AS m FROM r GROUP BY 1),
bm AS (SELECT business_id, avg(stars) AS m FROM r GROUP BY 1)
SELECT q.user_id, q.business_id,
       CASE WHEN um.m IS NULL THEN (SELECT avg(stars) FROM r) WHEN bm.m IS NULL THEN um.m
            ELSE (um.m + bm.m) / 2 END AS fallback,
       CASE WHEN um.m IS NULL THEN 'global' WHEN bm.m IS NULL THEN 'user' ELSE 'midpoint' END AS kind
FROM q LEFT JOIN um ON um.user_id = q.user_id LEFT JOIN bm ON bm.business_id = q.business_id

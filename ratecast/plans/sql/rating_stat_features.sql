-- User mean and spread and business mean per request, missing means imputed.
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
us AS (SELECT user_id, avg(stars) AS m, stddev_pop(stars) AS s FROM r GROUP BY 1),
bs AS (SELECT business_id, avg(stars) AS m FROM r GROUP BY 1),
j AS (
    SELECT q.user_id, q.business_id, us.m AS user_mean, us.s AS user_std, bs.m AS business_mean
    FROM q LEFT JOIN us ON us.user_id = q.user_id LEFT JOIN bs ON bs.business_id = q.business_id
)
SELECT user_id, business_id, coalesce(user_mean, avg(user_mean) OVER ()) AS user_mean, user_std,
       coalesce(business_mean, avg(business_mean) OVER ()) AS business_mean
FROM j

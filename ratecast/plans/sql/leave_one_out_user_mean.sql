-- The user's published average with this business's stars taken out.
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
u AS (SELECT DISTINCT user_id, review_count, average_stars FROM users)
SELECT r.user_id, r.business_id,
       CASE WHEN u.review_count > 1 THEN (u.review_count * u.average_stars - b.stars) / (u.review_count - 1) END AS loo_mean
FROM r LEFT JOIN u ON u.user_id = r.user_id LEFT JOIN business b ON b.business_id = r.business_id

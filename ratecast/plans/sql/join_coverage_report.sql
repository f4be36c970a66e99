-- Valid ratings whose business, user and check-in records exist.
WITH r AS (
    SELECT trim(user_id) AS user_id, trim(business_id) AS business_id,
           max(TRY_CAST(trim(stars) AS DOUBLE)) AS stars
    FROM ratings_train
    WHERE trim(user_id) <> '' AND trim(business_id) <> ''
      AND trim(user_id) <> 'user_id' AND trim(business_id) <> 'business_id'
      AND regexp_full_match(trim(stars), '[0-9]+(\.[0-9]+)?')
      AND TRY_CAST(trim(stars) AS DOUBLE) BETWEEN 1 AND 5
    GROUP BY 1, 2
)
SELECT count(*) AS ratings,
       count(*) FILTER (WHERE business_id IN (SELECT business_id FROM business)) AS with_business,
       count(*) FILTER (WHERE user_id IN (SELECT user_id FROM users)) AS with_user,
       count(*) FILTER (WHERE business_id IN (SELECT business_id FROM checkins WHERE time IS NOT NULL)) AS with_checkin
FROM r

-- Characters of the longest review written for each training pair.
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
rv AS (SELECT DISTINCT review_id, user_id, business_id, text FROM reviews)
SELECT r.user_id, r.business_id, max(length(rv.text))::BIGINT AS review_length
FROM r LEFT JOIN rv ON rv.user_id = r.user_id AND rv.business_id = r.business_id
GROUP BY 1, 2

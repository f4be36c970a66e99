-- Users who rated both businesses, for every ordered pair sharing a rater.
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
SELECT a.business_id, b.business_id AS neighbor_id, count(*) AS n_corated
FROM r a JOIN r b ON a.user_id = b.user_id GROUP BY 1, 2

-- Hold-out rows that repeat, are cold, unknown to the records, or already rated.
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
h AS (
    SELECT trim(user_id) AS user_id, trim(business_id) AS business_id FROM ratings_holdout
    WHERE trim(user_id) <> '' AND trim(business_id) <> ''
      AND trim(user_id) <> 'user_id' AND trim(business_id) <> 'business_id'
)
SELECT count(*) AS rows,
       count(DISTINCT (user_id, business_id)) AS distinct_pairs,
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM r)) AS cold_user_rows,
       count(*) FILTER (WHERE user_id IN (SELECT user_id FROM r)
                        AND business_id NOT IN (SELECT business_id FROM r)) AS cold_business_rows,
       count(*) FILTER (WHERE (user_id, business_id) IN (SELECT (user_id, business_id) FROM r)) AS seen_pair_rows,
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM users)) AS unknown_user_rows,
       count(*) FILTER (WHERE business_id NOT IN (SELECT business_id FROM business)) AS unknown_business_rows
FROM h

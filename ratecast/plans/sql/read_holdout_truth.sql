-- True stars per hold-out pair and the number of valid rows carrying it.
WITH t AS (
    SELECT trim(user_id) AS user_id, trim(business_id) AS business_id, TRY_CAST(trim(stars) AS DOUBLE) AS truth
    FROM ratings_holdout
    WHERE trim(user_id) <> '' AND trim(business_id) <> ''
      AND trim(user_id) <> 'user_id' AND trim(business_id) <> 'business_id'
      AND regexp_full_match(trim(stars), '[0-9]+(\.[0-9]+)?')
      AND TRY_CAST(trim(stars) AS DOUBLE) BETWEEN 1 AND 5
)
SELECT user_id, business_id, max(truth) AS stars, count(*) AS n FROM t GROUP BY 1, 2

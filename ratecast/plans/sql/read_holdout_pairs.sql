-- Distinct trimmed hold-out requests.
WITH q AS (
    SELECT DISTINCT trim(user_id) AS user_id, trim(business_id) AS business_id
    FROM ratings_holdout
    WHERE trim(user_id) <> '' AND trim(business_id) <> ''
      AND trim(user_id) <> 'user_id' AND trim(business_id) <> 'business_id'
)
SELECT user_id, business_id FROM q

-- Scoring matrix per request, nulls imputed by this table's own column means.
WITH q AS (
    SELECT DISTINCT trim(user_id) AS user_id, trim(business_id) AS business_id
    FROM ratings_holdout
    WHERE trim(user_id) <> '' AND trim(business_id) <> ''
      AND trim(user_id) <> 'user_id' AND trim(business_id) <> 'business_id'
),
r AS (
    SELECT trim(user_id) AS user_id, trim(business_id) AS business_id,
           max(TRY_CAST(trim(stars) AS DOUBLE)) AS stars
    FROM ratings_train
    WHERE trim(user_id) <> '' AND trim(business_id) <> ''
      AND trim(user_id) <> 'user_id' AND trim(business_id) <> 'business_id'
      AND regexp_full_match(trim(stars), '[0-9]+(\.[0-9]+)?')
      AND TRY_CAST(trim(stars) AS DOUBLE) BETWEEN 1 AND 5
    GROUP BY 1, 2
),
u AS (
    SELECT DISTINCT user_id, average_stars, review_count, useful, funny, cool, elite, friends, yelping_since,
           compliment_funny, fans
    FROM users
),
raw AS (
    SELECT r.user_id, r.business_id,
           b.stars::DOUBLE AS business_stars, b.review_count::DOUBLE AS business_review_count,
           b.is_open::DOUBLE AS business_is_open, u.average_stars::DOUBLE AS user_average_stars,
           u.review_count::DOUBLE AS user_review_count, (u.useful + u.funny + u.cool)::DOUBLE AS useful,
           ((length(u.elite) - length(replace(u.elite, '20', ''))) // 2)::DOUBLE AS elite,
           ((length(u.friends) - length(replace(u.friends, '20', ''))) // 2 + 1)::DOUBLE AS friends,
           (DATE '2022-01-01' - TRY_CAST(substr(u.yelping_since, 1, 10) AS DATE))::DOUBLE / 365.25 AS yelping_since,
           u.compliment_funny::DOUBLE AS compliment_funny,
           (CASE WHEN c.time IS NULL THEN NULL ELSE coalesce(list_sum(map_values(c.time)), 0) END)::DOUBLE AS checkin,
           NULL AS stars
    FROM q r LEFT JOIN business b ON b.business_id = r.business_id
    LEFT JOIN u ON u.user_id = r.user_id
    LEFT JOIN checkins c ON c.business_id = r.business_id
)
SELECT user_id, business_id,
       coalesce(business_stars, avg(business_stars) OVER ()) AS business_stars,
       coalesce(business_review_count, avg(business_review_count) OVER ()) AS business_review_count,
       coalesce(business_is_open, avg(business_is_open) OVER ()) AS business_is_open,
       coalesce(user_average_stars, avg(user_average_stars) OVER ()) AS user_average_stars,
       coalesce(user_review_count, avg(user_review_count) OVER ()) AS user_review_count,
       coalesce(useful, avg(useful) OVER ()) AS useful,
       coalesce(elite, avg(elite) OVER ()) AS elite,
       coalesce(friends, avg(friends) OVER ()) AS friends,
       coalesce(yelping_since, avg(yelping_since) OVER ()) AS yelping_since,
       coalesce(compliment_funny, avg(compliment_funny) OVER ()) AS compliment_funny,
       coalesce(checkin, avg(checkin) OVER ()) AS checkin
FROM raw

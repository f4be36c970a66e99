-- Hold-out rows per absolute-error bucket of item-CF.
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
t AS (
    SELECT trim(user_id) AS user_id, trim(business_id) AS business_id, TRY_CAST(trim(stars) AS DOUBLE) AS truth
    FROM ratings_holdout
    WHERE trim(user_id) <> '' AND trim(business_id) <> ''
      AND trim(user_id) <> 'user_id' AND trim(business_id) <> 'business_id'
      AND regexp_full_match(trim(stars), '[0-9]+(\.[0-9]+)?')
      AND TRY_CAST(trim(stars) AS DOUBLE) BETWEEN 1 AND 5
),
um AS (SELECT user_id, count(*) AS n, avg(stars) AS m FROM r GROUP BY 1),
bm AS (SELECT business_id, count(*) AS n, avg(stars) AS m FROM r GROUP BY 1),
pairs AS (
    SELECT a.business_id AS i, b.business_id AS j, count(*) AS n,
           sum(a.stars) AS sx, sum(b.stars) AS sy, sum(a.stars * a.stars) AS sxx,
           sum(b.stars * b.stars) AS syy, sum(a.stars * b.stars) AS sxy
    FROM r a JOIN r b ON a.user_id = b.user_id GROUP BY 1, 2
),
w AS (
    SELECT i, j, n,
           CASE WHEN n * sxx - sx * sx > 0 AND n * syy - sy * sy > 0
                THEN (n * sxy - sx * sy) / (sqrt(n * sxx - sx * sx) * sqrt(n * syy - sy * sy))
                ELSE 0 END AS w
    FROM pairs
),
cand AS (
    SELECT q.user_id, q.business_id, r.business_id AS nb, r.stars AS rs,
           coalesce(w.n, 0) AS n, coalesce(w.w, 0) AS w
    FROM q JOIN r ON r.user_id = q.user_id
    JOIN bm ON bm.business_id = q.business_id
    LEFT JOIN w ON w.i = q.business_id AND w.j = r.business_id
),
gate AS (SELECT user_id, business_id, min(n) AS mn FROM cand GROUP BY 1, 2),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, business_id ORDER BY round(w, 12) DESC, nb) AS rk
    FROM cand
),
val AS (
    SELECT user_id, business_id, sum(w * rs) AS num, sum(abs(w)) AS den, sum(abs(round(w, 12))) AS den12
    FROM ranked WHERE rk <= 7 GROUP BY 1, 2
),
g AS (SELECT avg(stars) AS g FROM r),
cf AS (
    SELECT q.user_id, q.business_id,
           CASE WHEN um.n IS NULL THEN 'cold_user'
                WHEN bm.n IS NULL THEN 'cold_item'
                WHEN gate.mn < 10 THEN 'low_support'
                WHEN val.den12 = 0 THEN 'zero_weight'
                ELSE 'neighbors' END AS route,
           um.m AS um, bm.m AS bmm, val.num, val.den, gate.mn, g.g
    FROM q CROSS JOIN g
    LEFT JOIN um ON um.user_id = q.user_id
    LEFT JOIN bm ON bm.business_id = q.business_id
    LEFT JOIN gate ON gate.user_id = q.user_id AND gate.business_id = q.business_id
    LEFT JOIN val ON val.user_id = q.user_id AND val.business_id = q.business_id
),
pred AS (
    SELECT user_id, business_id,
           CASE route WHEN 'cold_user' THEN g WHEN 'cold_item' THEN um
                      WHEN 'neighbors' THEN num / den ELSE (um + bmm) / 2 END AS prediction,
           route,
           CASE WHEN route IN ('cold_user', 'cold_item') THEN 0 ELSE mn END AS min_corated_seen
    FROM cf
),
labels AS (SELECT * FROM (VALUES (0, '>=0 and <1'), (1, '>=1 and <2'), (2, '>=2 and <3'), (3, '>=3 and <4'), (4, '>=4')) v(b, bucket)),
e AS (
    SELECT least(floor(abs(pred.prediction - t.truth)), 4) AS b
    FROM t JOIN pred ON pred.user_id = t.user_id AND pred.business_id = t.business_id
)
SELECT labels.bucket, count(e.b) AS n FROM labels LEFT JOIN e ON e.b = labels.b GROUP BY 1

WITH split AS {{split_by_track}}, guesses AS (
    SELECT popularity,
           (SELECT avg(popularity) FROM split WHERE side = 'train') AS overall,
           (SELECT avg(popularity) FROM split WHERE side = 'train' AND genre = tested.genre) AS own
    FROM split AS tested
    WHERE side = 'test'
), errors AS (
    SELECT 'overall_mean' AS model, popularity, overall - popularity AS miss FROM guesses
    UNION ALL
    SELECT 'genre_mean', popularity, coalesce(own, overall) - popularity FROM guesses
)
SELECT model, count(popularity) AS test_rows, sqrt(avg(miss ** 2)) AS rmse, avg(abs(miss)) AS mae,
       1 - avg(miss ** 2) / nullif(var_pop(popularity), 0) AS r2
FROM (VALUES ('overall_mean'), ('genre_mean')) AS models (model)
LEFT JOIN errors USING (model)
GROUP BY model

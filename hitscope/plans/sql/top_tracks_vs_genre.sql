WITH benchmarked AS (
    SELECT genre, trim(track_name, ' ') AS track_name, trim(artist_name, ' ') AS artist_name, popularity,
           sum(popularity) OVER (PARTITION BY genre) AS genre_sum, count(*) OVER (PARTITION BY genre) AS genre_size
    FROM {{scored_tracks}}
    WHERE genre IN ('Pop', 'Rock', 'Rap')
)
SELECT genre,
       (row_number() OVER (PARTITION BY genre ORDER BY avg(popularity) DESC, track_name NULLS FIRST, artist_name))
           ::INTEGER AS rank_in_genre,
       track_name, artist_name,
       round(100 * sum(popularity) / count(*)) / 100 AS track_popularity,
       round(100 * genre_sum / genre_size) / 100 AS genre_avg,
       round(100 * (sum(popularity) * genre_size - genre_sum * count(*)) / (genre_size * count(*))) / 100
           AS delta_vs_genre
FROM benchmarked
WHERE genre_size >= 500 AND genre_sum > 35 * genre_size AND artist_name <> ''
GROUP BY genre, track_name, artist_name, genre_sum, genre_size
QUALIFY rank_in_genre <= 3

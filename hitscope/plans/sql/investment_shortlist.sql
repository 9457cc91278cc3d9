SELECT genre, opportunity_score, rank_in_genre, artist_name, artists.track_count, artists.avg_popularity
FROM {{emerging_by_genre}} AS artists
JOIN {{market_opportunity}} USING (genre)

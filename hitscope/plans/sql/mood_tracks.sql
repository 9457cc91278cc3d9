-- The scored Pop and Rap tracks that have a mood.
SELECT genre, mood_order, mood, popularity
FROM {{scored_tracks}}
JOIN {{mood_quadrants}} ON energetic = (energy >= 0.5) AND happy = (valence >= 0.5)
WHERE genre IN ('Pop', 'Rap')

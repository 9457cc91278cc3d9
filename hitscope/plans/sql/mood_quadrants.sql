-- The four moods, by whether energy and valence are at least 0.5.
SELECT *
FROM (VALUES (1, 'HAPPY-ENERGETIC', true, true), (2, 'DARK-ENERGETIC', true, false),
             (3, 'CHILL-HAPPY', false, true), (4, 'SAD-CHILL', false, false))
     AS moods (mood_order, mood, energetic, happy)

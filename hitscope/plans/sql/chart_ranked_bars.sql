SELECT (row_number() OVER (ORDER BY count(*) DESC, artist))::INTEGER AS place, artist AS artist_name,
       if(length(artist) <= 22, artist, artist[1:19] || '...') AS label, count(*) AS hit_count
FROM (SELECT trim(artist_name, ' ') AS artist FROM {{judged_tracks}} WHERE hit)
WHERE artist <> ''
GROUP BY artist
QUALIFY place <= 12

WITH both_sides AS (
    SELECT true AS learned, * FROM {{model_rows}}
    UNION ALL BY NAME
    SELECT false AS learned, *, duration_ms / 1000 AS duration_s FROM candidate_tracks WHERE genre IN ('Pop', 'Rap')
), features AS (
    SELECT unnest(['danceability', 'energy', 'loudness', 'tempo', 'speechiness', 'valence', 'duration_s', 'acousticness',
        'liveness', 'instrumentalness', 'key', 'mode', 'time_signature']) AS feature, unnest(range(1, 14)) AS slot
), cells AS (
    SELECT feature, slot, learned,
        [danceability, energy, loudness, tempo, speechiness, valence, duration_s, acousticness, liveness,
            instrumentalness][slot] AS number,
        CASE feature WHEN 'key' THEN key WHEN 'mode' THEN mode WHEN 'time_signature' THEN time_signature END AS category
    FROM both_sides, features
), counts AS (
    SELECT feature, number, count(*) FILTER (learned) AS known, count(*) FILTER (NOT learned) AS offered
    FROM cells
    WHERE isfinite(number) OR trim(category, ' ') <> ''
    GROUP BY feature, number, category
), shares AS (
    SELECT *,
        known / nullif(sum(known) OVER whole, 0) - offered / nullif(sum(offered) OVER whole, 0) AS gap,
        sum(known) OVER so_far / nullif(sum(known) OVER whole, 0)
            - sum(offered) OVER so_far / nullif(sum(offered) OVER whole, 0) AS running_gap,
        known > 0 OR number BETWEEN min(number) FILTER (known > 0) OVER whole
            AND max(number) FILTER (known > 0) OVER whole AS inside
    FROM counts
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY number)
)
SELECT feature, coalesce(sum(known), 0)::BIGINT AS model_count, coalesce(sum(offered), 0)::BIGINT AS candidate_count,
    (SELECT count(*) FROM both_sides WHERE NOT learned) - candidate_count AS skipped_count,
    coalesce(sum(offered) FILTER (inside IS NOT TRUE), 0)::BIGINT AS outside_count,
    CASE WHEN slot <= 10 THEN max(abs(running_gap)) ELSE sum(abs(gap)) / 2 END AS distance
FROM features LEFT JOIN shares USING (feature)
GROUP BY feature, slot

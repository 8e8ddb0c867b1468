SELECT DISTINCT
    globaleventid,
    CASE
        WHEN avgtone IS NULL OR isnan(avgtone) THEN 'an unknown tone'
        WHEN avgtone > 5 THEN 'a very positive tone'
        WHEN avgtone > 0 THEN 'a somewhat positive tone'
        WHEN avgtone = 0 THEN 'a neutral tone'
        WHEN avgtone > -5 THEN 'a somewhat negative tone'
        ELSE 'a very negative tone'
    END AS tone_band,
    CASE
        WHEN goldsteinscale IS NULL OR isnan(goldsteinscale) THEN 'an event with unknown impact'
        WHEN goldsteinscale > 7 THEN 'a highly cooperative event'
        WHEN goldsteinscale > 3 THEN 'a moderately cooperative event'
        WHEN goldsteinscale > -3 THEN 'a neutral to slightly impactful event'
        WHEN goldsteinscale > -7 THEN 'a moderately conflictual event'
        ELSE 'a highly conflictual event'
    END AS impact_band,
    CASE quadclass
        WHEN 1 THEN 'Verbal Cooperation'
        WHEN 2 THEN 'Material Cooperation'
        WHEN 3 THEN 'Verbal Conflict'
        WHEN 4 THEN 'Material Conflict'
        ELSE 'Unknown classification'
    END AS class_label,
    coalesce(nullif(eventcode, ''), 'unknown') AS code,
    coalesce(nullif(actor1name, ''), 'unknown') AS actor1,
    coalesce(nullif(actor2name, ''), 'unknown') AS actor2
FROM news_events

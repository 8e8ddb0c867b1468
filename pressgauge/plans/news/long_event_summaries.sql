-- uses: event_summaries, describe_events
WITH printed AS (
    SELECT *, list_transform([goldsteinscale, avgtone], lambda x: CASE
        WHEN x IS NULL THEN 'unknown'
        WHEN contains(x::VARCHAR, 'e') THEN regexp_replace(x::VARCHAR::DECIMAL(38, 20)::VARCHAR, '(\.\d+?)0*$', '\1')
        ELSE x::VARCHAR
    END) AS numbers, strpos(combined, ' Involved persons: ') AS opening
    FROM event_summaries
)
SELECT
    country,
    globaleventid,
    gkgrecordid,
    left(combined, opening) || 'It has the CAMEO code ' || code || '. The event is classified as ' || class_label
        || '. The Goldstein scale value is ' || numbers[1]
        || ', indicating ' || if(goldsteinscale IS NULL, 'an event with unknown impact', impact_band)
        || '. The average tone was ' || numbers[2]
        || ', suggesting ' || if(avgtone IS NULL, 'an unknown tone', tone_band)
        || '. The primary actors involved were ' || actor1 || ' and ' || actor2
        || '. This event was mentioned ' || coalesce(nummentions::VARCHAR, 'an unknown number of')
        || ' times across ' || coalesce(numsources::VARCHAR, 'an unknown number of')
        || ' sources in ' || coalesce(numarticles::VARCHAR, 'an unknown number of')
        || ' articles.' || substr(combined, opening) AS long_summary
FROM printed
JOIN describe_events USING (globaleventid)

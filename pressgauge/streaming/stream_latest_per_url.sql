-- uses: parsed_events
SELECT globaleventid, sourceurl, dateadded, eventcode, nummentions, avgtone, ingested_at
FROM parsed_events
QUALIFY row_number() OVER (PARTITION BY sourceurl ORDER BY dateadded DESC, globaleventid DESC) = 1

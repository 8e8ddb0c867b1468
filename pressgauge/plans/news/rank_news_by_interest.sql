-- uses: event_summaries, summary_components
WITH tokens AS (
    SELECT country, unnest(regexp_extract_all(
        'economic growth and technology sector in '
            || translate(country, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^ \t\n\r.,:;]+'
    )) AS token
    FROM (SELECT DISTINCT country FROM market_pairs)
), counts AS (
    SELECT country, (('0x' || left(md5(token), 8))::BIGINT % 1536)::INTEGER AS slot, count(*) AS tokens
    FROM tokens
    GROUP BY ALL
), interests AS (
    SELECT country, slot, tokens / sqrt(sum(tokens * tokens) OVER (PARTITION BY country)) AS wanted FROM counts
), cosines AS (
    SELECT country, globaleventid, added_time, sourceurl, combined, coalesce(sum(component * wanted), 0) AS cosine
    FROM (SELECT DISTINCT country, globaleventid, added_time, sourceurl, combined FROM event_summaries)
    JOIN summary_components USING (combined)
    LEFT JOIN interests USING (country, slot)
    GROUP BY ALL
), best AS (
    SELECT country, globaleventid, added_time, sourceurl, max(cosine) AS similarity FROM cosines GROUP BY ALL
)
SELECT
    country,
    row_number() OVER (PARTITION BY country ORDER BY round(similarity, 6) DESC, globaleventid DESC)::INTEGER
        AS interest_rank,
    globaleventid, added_time, sourceurl, similarity
FROM best
QUALIFY interest_rank <= 100

WITH t AS (SELECT DISTINCT * FROM track_rows), s AS (SELECT source_album_id, CASE WHEN regexp_full_match(track_length, '[0-9]+:[0-5][0-9]')
          THEN TRY_CAST(regexp_extract(track_length, '^([0-9]+):([0-5][0-9])$', 1) AS BIGINT) * 60
             + TRY_CAST(regexp_extract(track_length, '^([0-9]+):([0-5][0-9])$', 2) AS BIGINT)
     WHEN regexp_full_match(track_length, '[0-9]+:[0-5][0-9]:[0-5][0-9]')
          THEN TRY_CAST(regexp_extract(track_length, '^([0-9]+):([0-5][0-9]):([0-5][0-9])$', 1) AS BIGINT) * 3600
             + TRY_CAST(regexp_extract(track_length, '^([0-9]+):([0-5][0-9]):([0-5][0-9])$', 2) AS BIGINT) * 60
             + TRY_CAST(regexp_extract(track_length, '^([0-9]+):([0-5][0-9]):([0-5][0-9])$', 3) AS BIGINT) END AS s FROM t)
SELECT source_album_id, count(*) AS tracks, count(s) AS timed_tracks, CAST(sum(s) AS BIGINT) AS runtime_s FROM s GROUP BY source_album_id

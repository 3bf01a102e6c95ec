SELECT DISTINCT ON (source_file, record_no) *,
       TRY_CAST(regexp_extract(
           created_at,
           '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)\d*(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?$',
           1) AS TIMESTAMP)
       - CASE WHEN regexp_matches(created_at, '[+-]\d\d:\d\d$')
              THEN to_minutes((created_at[-5:-4]::INT * 60 + created_at[-2:]::INT) * if(created_at[-6] = '-', -1, 1))
              ELSE to_minutes(0) END AS utc_time
FROM tweets

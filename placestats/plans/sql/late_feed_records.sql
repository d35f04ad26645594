-- Delivered photo records taken more than 30 days before arrival.
SELECT file_name, line_no, photo_id, taken, received_at,
       floor((epoch_us(received_at) - epoch_us(taken)) / 86400000000)::BIGINT AS lateness_days
FROM (SELECT *, CASE WHEN regexp_full_match(date_taken, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                     THEN try_strptime(replace(date_taken, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS taken_local FROM (SELECT file_name, line_no, received_at, line, f[1] AS photo_id, f[2] AS owner, f[3] AS tags, f[4] AS date_taken, f[5] AS place_id,
       CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS accuracy
FROM (SELECT *, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM photo_feed) WHERE len(f) >= 5)),
     LATERAL (SELECT timezone('UTC', taken_local) AS taken)
WHERE taken IS NOT NULL AND epoch_us(received_at) - epoch_us(taken) > 30 * 86400000000

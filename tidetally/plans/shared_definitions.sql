-- The views of the tables that the statements beside the plans start from.
WITH
messages AS (
  SELECT *, epoch_us(ts) AS us, epoch_us(ts) // 1000000 AS sec,
         least(epoch_us(sent_at), epoch_us(ts)) AS sent_us
  FROM host_messages),
keyed AS (
  SELECT *, (sec // 2 + 1) * 2 AS batch_end,
         split_part(msg_key, ' ', 1) AS host, split_part(msg_key, ' ', 2) AS metric
  FROM messages WHERE msg_key = '' OR rtrim(msg_key, ' ') <> ''),
readings AS (
  SELECT *, try_cast(msg_value AS INTEGER) AS reading
  FROM keyed
  WHERE regexp_full_match(msg_value, '[+-]?[0-9]+') AND try_cast(msg_value AS INTEGER) IS NOT NULL),
windowed_readings AS (
  SELECT *, (sec // 10 + unnest([1, 2, 3])) * 10 AS window_end FROM readings),
windows AS (
  SELECT window_end, count(*) AS n, sum(reading)::BIGINT AS total,
         floor(avg(reading) + 0.5)::BIGINT AS avg_value
  FROM windowed_readings GROUP BY ALL),
host_totals AS (SELECT batch_end, host, count(*) AS n FROM readings GROUP BY ALL),
summaries AS (
  SELECT batch_end, sum(n)::BIGINT AS n, count(*) AS n_hosts,
         string_agg('(' || host || ', Counts: ' || n || ') ', '' ORDER BY host) AS summary
  FROM host_totals GROUP BY ALL),
batches AS (
  SELECT s.*, coalesce(w.avg_value, 0) AS avg_value
  FROM summaries s ASOF LEFT JOIN windows w ON s.batch_end >= w.window_end),
saved_positions AS (
  SELECT job_name, topic, partition_no,
         first(next_offset ORDER BY committed_at DESC, next_offset DESC) AS next_offset
  FROM consumer_commits WHERE next_offset IS NOT NULL GROUP BY ALL),
split_files AS (
  SELECT file_id, file_path,
         string_split(regexp_replace(regexp_replace(file_text, '\r\n?', chr(10), 'g'), '\n$', ''), chr(10)) AS all_lines
  FROM log_files WHERE file_text <> ''),
file_lines AS (
  SELECT file_id, generate_subscripts(all_lines, 1)::BIGINT AS line_no, file_path, unnest(all_lines) AS line
  FROM split_files),
-- Bytes are cut into characters, truncated characters and stray bytes; the last two become U+FFFD.
decoded_bytes AS (
  SELECT raw, coalesce(
    try(decode(raw)),
    array_to_string(list_transform(
      regexp_extract_all(hex(raw),
        '(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB].|E[1-9ABCEF][89AB].|ED[89].)(?:[89AB].)?'
        || '|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].){0,2}|..'),
      lambda unit: coalesce(try(decode(unhex(unit))), chr(65533))), '')) AS decoded
  FROM (SELECT msg_key AS raw FROM text_messages UNION SELECT msg_value FROM text_messages)
  WHERE raw IS NOT NULL),
all_lines AS (
  SELECT 'socket' AS origin, NULL AS topic, line_id, epoch_us(ts) // 1000000 AS sec, line FROM socket_lines
  UNION ALL
  SELECT 'topics', topic, NULL, epoch_us(ts) // 1000000, decoded FROM text_messages JOIN decoded_bytes ON msg_value = raw
  UNION ALL
  SELECT 'feeds', topic, NULL, epoch_us(ts) // 1000000, msg_value FROM feed_messages
  UNION ALL
  SELECT 'files', NULL, NULL, NULL, line FROM file_lines),
words AS (
  SELECT origin, topic, line_id, sec, (sec // 10 + 1) * 10 AS batch_end,
         generate_subscripts(string_split(rtrim(line, ' '), ' '), 1)::INTEGER AS word_no,
         unnest(string_split(rtrim(line, ' '), ' ')) AS word
  FROM all_lines WHERE line = '' OR rtrim(line, ' ') <> '')

WITH p AS (
  SELECT log_file, line_no, line,
         regexp_extract(line, '^(?s)([A-Za-z]{3}) +(\d{1,2}) (\d{2}:\d{2}:\d{2}) (\S+) +sshd\[(\d+)\]: (.*)$', 1) || ' ' || regexp_extract(line, '^(?s)([A-Za-z]{3}) +(\d{1,2}) (\d{2}:\d{2}:\d{2}) (\S+) +sshd\[(\d+)\]: (.*)$', 2)::INTEGER::VARCHAR || ' ' || regexp_extract(line, '^(?s)([A-Za-z]{3}) +(\d{1,2}) (\d{2}:\d{2}:\d{2}) (\S+) +sshd\[(\d+)\]: (.*)$', 3) AS stamp,
         regexp_extract(line, '^(?s)([A-Za-z]{3}) +(\d{1,2}) (\d{2}:\d{2}:\d{2}) (\S+) +sshd\[(\d+)\]: (.*)$', 4) AS host, regexp_extract(line, '^(?s)([A-Za-z]{3}) +(\d{1,2}) (\d{2}:\d{2}:\d{2}) (\S+) +sshd\[(\d+)\]: (.*)$', 5)::INTEGER AS process_id,
         regexp_extract(line, '^(?s)([A-Za-z]{3}) +(\d{1,2}) (\d{2}:\d{2}:\d{2}) (\S+) +sshd\[(\d+)\]: (.*)$', 6) AS message
  FROM log_lines WHERE starts_with(log_file, 'auth/') AND regexp_full_match(line, '(?s)([A-Za-z]{3}) +(\d{1,2}) (\d{2}:\d{2}:\d{2}) (\S+) +sshd\[(\d+)\]: (.*)')),
i AS (SELECT regexp_extract(message, '^Invalid user (\S*) from (\S+)', 2) AS ip, regexp_extract(message, '^Invalid user (\S*) from (\S+)', 1) AS u FROM p WHERE regexp_matches(message, '^Invalid user (\S*) from (\S+)')),
b AS (SELECT regexp_extract(message, '^reverse mapping checking getaddrinfo for (\S+) \[([^\]]+)\] failed - POSSIBLE BREAK-IN ATTEMPT!$', 2) AS ip, regexp_extract(message, '^reverse mapping checking getaddrinfo for (\S+) \[([^\]]+)\] failed - POSSIBLE BREAK-IN ATTEMPT!$', 1) AS nm FROM p WHERE regexp_full_match(message, 'reverse mapping checking getaddrinfo for (\S+) \[([^\]]+)\] failed - POSSIBLE BREAK-IN ATTEMPT!')),
ia AS (SELECT ip, count(*) AS invalid_user_events, count(DISTINCT u) AS distinct_invalid_users FROM i GROUP BY 1),
ba AS (SELECT ip, count(*) AS breakin_events, count(DISTINCT nm) AS distinct_breakin_names FROM b GROUP BY 1)
SELECT ia.ip, invalid_user_events, distinct_invalid_users, breakin_events, distinct_breakin_names FROM ia JOIN ba USING (ip)

WITH p AS (
  SELECT log_file, line_no, line,
         regexp_extract(line, '^(?s)([A-Za-z]{3}) +(\d{1,2}) (\d{2}:\d{2}:\d{2}) (\S+) +sshd\[(\d+)\]: (.*)$', 1) || ' ' || regexp_extract(line, '^(?s)([A-Za-z]{3}) +(\d{1,2}) (\d{2}:\d{2}:\d{2}) (\S+) +sshd\[(\d+)\]: (.*)$', 2)::INTEGER::VARCHAR || ' ' || regexp_extract(line, '^(?s)([A-Za-z]{3}) +(\d{1,2}) (\d{2}:\d{2}:\d{2}) (\S+) +sshd\[(\d+)\]: (.*)$', 3) AS stamp,
         regexp_extract(line, '^(?s)([A-Za-z]{3}) +(\d{1,2}) (\d{2}:\d{2}:\d{2}) (\S+) +sshd\[(\d+)\]: (.*)$', 4) AS host, regexp_extract(line, '^(?s)([A-Za-z]{3}) +(\d{1,2}) (\d{2}:\d{2}:\d{2}) (\S+) +sshd\[(\d+)\]: (.*)$', 5)::INTEGER AS process_id,
         regexp_extract(line, '^(?s)([A-Za-z]{3}) +(\d{1,2}) (\d{2}:\d{2}:\d{2}) (\S+) +sshd\[(\d+)\]: (.*)$', 6) AS message
  FROM log_lines WHERE starts_with(log_file, 'auth/') AND regexp_full_match(line, '(?s)([A-Za-z]{3}) +(\d{1,2}) (\d{2}:\d{2}:\d{2}) (\S+) +sshd\[(\d+)\]: (.*)'))
SELECT log_file, line_no, host, regexp_extract(message, '^Accepted (\S+) for (\S+) from (\S+) port (\d+) ssh2$', 1) AS method, regexp_extract(message, '^Accepted (\S+) for (\S+) from (\S+) port (\d+) ssh2$', 2) AS username,
       regexp_extract(message, '^Accepted (\S+) for (\S+) from (\S+) port (\d+) ssh2$', 3) AS ip, regexp_extract(message, '^Accepted (\S+) for (\S+) from (\S+) port (\d+) ssh2$', 4)::INTEGER AS port
FROM p WHERE regexp_full_match(message, 'Accepted (\S+) for (\S+) from (\S+) port (\d+) ssh2')

WITH p AS (
  SELECT line, regexp_extract(line, '^(?s)([A-Za-z]{3}) +(\d{1,2}) (\d{2}:\d{2}:\d{2}) (\S+) +sshd\[(\d+)\]: (.*)$', 6) AS message,
         regexp_full_match(line, '(?s)([A-Za-z]{3}) +(\d{1,2}) (\d{2}:\d{2}:\d{2}) (\S+) +sshd\[(\d+)\]: (.*)') AS ok
  FROM log_lines WHERE starts_with(log_file, 'auth/')),
u AS (SELECT CASE WHEN regexp_full_match(message, '(?s)message repeated \d+ times: \[ (.*)\]')
                  THEN regexp_extract(message, '^(?s)message repeated \d+ times: \[ (.*)\]$', 1) ELSE message END AS m FROM p WHERE ok),
f AS (SELECT regexp_extract(m, '^Failed password for (invalid user +)?(\S+) from (\S+) port (\d+) ssh2$', 3) AS ip FROM u
      WHERE regexp_full_match(m, 'Failed password for (invalid user +)?(\S+) from (\S+) port (\d+) ssh2')),
per_ip AS (SELECT ip, count(*) AS n FROM f GROUP BY 1),
top AS (SELECT ip, n FROM per_ip ORDER BY n DESC, ip LIMIT 1),
v4 AS (SELECT DISTINCT x FROM (SELECT unnest(regexp_extract_all(line, '\b\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}\b')) AS x FROM p)
       WHERE list_bool_and(list_transform(string_split(x, '.'), lambda o: o::INTEGER <= 255)))
SELECT (SELECT count(*) FROM p) AS total_lines, (SELECT count(*) FROM f) AS failed_passwords,
  (SELECT count(*) FROM p WHERE contains(line, 'pam_unix(sshd:auth): authentication failure;')) AS authentication_failures,
  (SELECT count(*) FROM p WHERE ok AND regexp_matches(message, '^Invalid user (\S*) from (\S+)')) AS invalid_user_events,
  (SELECT count(*) FROM p WHERE contains(line, 'POSSIBLE BREAK-IN ATTEMPT!')) AS breakin_warnings,
  (SELECT count(*) FROM p WHERE ok AND regexp_full_match(message, 'Accepted (\S+) for (\S+) from (\S+) port (\d+) ssh2')) AS accepted_logins,
  (SELECT count(*) FROM v4) AS distinct_ipv4, (SELECT count(*) FROM per_ip WHERE n >= 10) AS suspicious_ips,
  (SELECT ip FROM top) AS top_attacker_ip, (SELECT n FROM top) AS top_attacker_failures

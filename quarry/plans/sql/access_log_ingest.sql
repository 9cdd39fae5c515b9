WITH a AS (
  SELECT log_file, line_no, line,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
  FROM log_lines WHERE starts_with(log_file, 'access/')),
c AS (
  SELECT *, coalesce(trim(t, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '', true) AS blank,
         coalesce(regexp_full_match(t, '(\S+) (\S+) (\S+) \[([^\]]*)\] "(\S+) (\S+) HTTP/(\S+)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"'), false) AS ok FROM a),
req AS (
  SELECT log_file, line_no, r.ip AS ip, try_strptime(r.stamp, '%d/%b/%Y:%H:%M:%S %z') AS ts, r.method AS method, r.url AS url,
         r.http_version AS http_version, r.status::INTEGER AS status_code,
         CASE WHEN r.size = '-' THEN NULL ELSE r.size::BIGINT END AS content_length, r.referrer AS referrer, r.user_agent AS user_agent
  FROM (SELECT log_file, line_no,
               regexp_extract(t, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "(\S+) (\S+) HTTP/(\S+)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"$', ['ip', 'identity', 'usr', 'stamp', 'method', 'url', 'http_version', 'status', 'size', 'referrer', 'user_agent']) AS r
        FROM c WHERE ok AND NOT blank)) SELECT * FROM req

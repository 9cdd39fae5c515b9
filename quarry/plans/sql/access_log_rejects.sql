WITH a AS (
  SELECT log_file, line_no, line,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
  FROM log_lines WHERE starts_with(log_file, 'access/')),
c AS (
  SELECT *, coalesce(trim(t, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '', true) AS blank,
         coalesce(regexp_full_match(t, '(\S+) (\S+) (\S+) \[([^\]]*)\] "(\S+) (\S+) HTTP/(\S+)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"'), false) AS ok FROM a) SELECT log_file, line_no, line FROM c WHERE NOT blank AND NOT ok

SELECT log_file, split_part(log_file, '/', 1) AS kind, count(*) AS lines, count(*) FILTER (WHERE regexp_full_match(line, '\s*')) AS blank_lines,
       min(line_no) AS first_line_no, max(line_no) AS last_line_no,
       min(line_no) = 1 AND max(line_no) = count(*) AND count(DISTINCT line_no) = count(*) AS complete
FROM log_lines GROUP BY 1

WITH f AS (SELECT regexp_replace(Country, '^\s+|\s+$', '', 'g') AS Country, CustomerID IS NULL AS c,
                  Description IS NULL OR regexp_full_match(Description, '\s*') AS d FROM retail_lines)
SELECT Country, count(*) AS rows, 100.0 * count(*) FILTER (WHERE c) / count(*) AS CustomerID_missing_percent,
       100.0 * count(*) FILTER (WHERE d) / count(*) AS Description_missing_percent,
       count(*) FILTER (WHERE c AND d) AS all_missing, count(*) FILTER (WHERE c <> d) AS some_missing
FROM f GROUP BY 1

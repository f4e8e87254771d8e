-- uses: judged_lines
SELECT feed, file_name, count(*) AS n_lines, count(*) FILTER (accepted) AS n_accepted,
       count(*) FILTER (NOT accepted AND NOT blank) AS n_quarantined,
       count(*) FILTER (blank) AS n_blank
FROM judged_lines
GROUP BY ALL

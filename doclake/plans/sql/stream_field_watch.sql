SELECT path,
       kind,
       timezone('UTC', min(received_at)) AS first_seen,
       timezone('UTC', max(received_at)) AS last_seen,
       min(line_id) AS first_line_id
FROM contents
WHERE collection = 'calls'
GROUP BY ALL

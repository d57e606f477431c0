SELECT word,
       count(*) FILTER (origin = 'files') AS in_files,
       count(*) FILTER (origin = 'socket') AS in_socket,
       count(*) FILTER (origin = 'topics') AS in_topics,
       count(*) AS n
FROM words WHERE origin <> 'feeds'
GROUP BY word

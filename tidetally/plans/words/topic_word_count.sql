SELECT batch_end, word, count(*) AS n, 'counts-' || batch_end * 1000 AS folder
FROM words WHERE origin = 'topics' AND topic IN ('app_log', 'support_chat', 'audit_log')
GROUP BY batch_end, word

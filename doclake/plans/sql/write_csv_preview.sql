SELECT _id,
       subject,
       refund,
       assignee.team AS team,
       len(tags)::INTEGER AS n_tags,
       base64(digest) AS digest
FROM staged_tickets
ORDER BY _id
LIMIT 100

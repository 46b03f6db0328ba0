SELECT row_number() OVER (ORDER BY _id)::INTEGER AS position,
       _id,
       tenant_id,
       subject,
       timezone('UTC', opened_at) AS opened_at
FROM staged_tickets
QUALIFY position <= 5

SELECT _id,
       (generate_subscripts(history, 1) - 1)::INTEGER AS position,
       unnest(history).state AS state,
       timezone('UTC', unnest(history).changed_at) AS changed_at
FROM staged_tickets

SELECT plan_name,
       assignee.team AS team,
       count(*) AS n_tickets,
       count(*) FILTER (priority >= 3) AS n_high,
       sum(refund)::DECIMAL(28, 2) AS refund
FROM staged_tickets LEFT JOIN tenants USING (tenant_id)
GROUP BY ALL

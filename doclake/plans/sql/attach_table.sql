SELECT * FROM ticket_summaries

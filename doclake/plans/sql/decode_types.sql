SELECT _id, started_at, score, cost, streamed, output_tokens FROM calls

SELECT * EXCLUDE (raw_response, staged_at) FROM checked_staged

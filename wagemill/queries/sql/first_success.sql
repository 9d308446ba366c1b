SELECT occupation_code, start_year, end_year, requested_at, responses, response_id, attempt,
       raw_api_response
FROM request_answers

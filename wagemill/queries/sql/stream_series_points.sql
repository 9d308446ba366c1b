SELECT response_id, series_position, point_position, occupation_code, measure, point_year, parsed_value
FROM response_points JOIN decoded_responses USING (response_id)

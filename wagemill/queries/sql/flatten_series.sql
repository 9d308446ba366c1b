SELECT response_id, series_position, series_id, measure, raw_value, parsed_value
FROM response_points
WHERE point_position = 0

SELECT request_id, len(errors) = 0 AS valid, errors FROM checked

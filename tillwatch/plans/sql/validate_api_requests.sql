SELECT DISTINCT id AS request_id, if(is_object, feature, 'body') AS field_name,
       if(is_object, problem, 'not_an_object') AS problem, x AS bad_value
FROM $request_fields
WHERE problem NOTNULL

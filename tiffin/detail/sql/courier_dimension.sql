SELECT courier_id,
    if(json_type(courier_data, 'name') = 'VARCHAR', courier_data ->> 'name', '') AS courier_name
FROM staged_couriers

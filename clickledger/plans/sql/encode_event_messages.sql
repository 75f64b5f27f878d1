SELECT NULL::VARCHAR AS msg_key,
       json_object(
           'event_time', coalesce(event_time, ''),
           'event_type', coalesce(event_type, ''),
           'product_id', coalesce(product_id::VARCHAR, ''),
           'category_id', coalesce(category_id::VARCHAR, ''),
           'category_code', coalesce(category_code, ''),
           'brand', coalesce(brand, ''),
           'price', coalesce(try_cast(price::VARCHAR AS DECIMAL(38, 2))::VARCHAR, ''),
           'user_id', coalesce(user_id::VARCHAR, ''),
           'user_session', coalesce(user_session, '')
       )::VARCHAR AS msg_value
FROM shop_events

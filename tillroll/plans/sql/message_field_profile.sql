select field_name, field_name in ('time', 'userid', 'courseid', 'fee', 'flag', 'orderid') as declared,
       count(*) as messages, count(*) filter ((body ->> field_name) is null) as null_values,
       count(*) filter ((body ->> field_name) = '') as empty_values,
       min(arrived_at) as first_seen, max(arrived_at) as last_seen
from (select body, arrived_at, unnest(list_distinct(json_keys(body))) as field_name from message_objects)
group by field_name

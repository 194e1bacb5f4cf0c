select 'OrderCount-' || day as counter_key, '' as counter_field, count(*) filter (paid) as counter_value
from topic_dated_orders
group by day

select 'OrderCount-' || day as counter_key, count(*) filter (paid) as counter_value, sum(paid_amount)::bigint as fee
from topic_dated_orders
group by day

select day, count(*) as total, count(*) filter (paid) as success, sum(paid_amount)::bigint as fee
from topic_orders
group by day

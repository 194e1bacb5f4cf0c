select day, hour, count(*) as total, count(*) filter (paid) as success, sum(paid_amount)::bigint as fee
from stored_orders
group by day, hour

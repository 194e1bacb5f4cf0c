select day, count(*) as total, count(*) filter (paid) as success, sum(paid_amount)::bigint as fee,
       success / total as paid_ratio
from stored_orders
group by day

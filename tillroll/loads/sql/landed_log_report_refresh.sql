select day, count(*) as total, count(*) filter (paid) as success, sum(paid_amount)::bigint as fee,
       success / total as paid_ratio, if(max(arrived) >= timestamp '2024-03-04', 2, 1) as last_run
from topic_orders
group by day

select distinct day, order_time[9:12] as hour_minute, count(*) over so_far as total,
       (sum(paid::int) over so_far)::bigint as success, (sum(paid_amount) over so_far)::bigint as fee,
       sum(paid_amount) over so_far / nullif(sum(paid_amount) over (partition by day), 0) as fee_reached
from stored_orders
window so_far as (partition by day order by order_time[9:12])

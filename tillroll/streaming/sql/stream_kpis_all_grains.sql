select grain, bucket, count(*) as total, count(*) filter (paid) as success, sum(paid_amount)::bigint as fee,
       success / total as paid_ratio
from (
    select paid, paid_amount, unnest(['day', 'hour', 'minute']) as grain,
           unnest([order_time[1:8], order_time[1:10], order_time[1:12]]) as bucket
    from topic_orders
)
group by grain, bucket

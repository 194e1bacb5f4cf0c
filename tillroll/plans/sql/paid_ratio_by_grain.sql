select grain, bucket, count(*) as total, count(*) filter (paid) as success, success / total as paid_ratio
from (
    select paid, unnest(['day', 'hour', 'minute']) as grain,
           unnest([order_time[1:8], order_time[1:10], order_time[1:12]]) as bucket
    from stored_orders
)
group by grain, bucket

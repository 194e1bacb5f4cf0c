select strftime(opens, '%Y%m%d%H%M%S') as window_start, count(*) filter (in_time) as total,
       count(*) filter (in_time and paid) as success, sum(if(in_time, paid_amount, 0))::bigint as fee,
       count(*) filter (not in_time) as late
from (
    select *, time_bucket(interval 10 minute, moment) as opens, arrived < opens + interval 20 minute as in_time
    from topic_timed_orders
)
group by opens

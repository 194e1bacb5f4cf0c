select strftime(opens, '%Y%m%d%H%M%S') as window_start,
       count(*) as total, count(*) filter (paid) as success, sum(paid_amount)::bigint as fee
from (
    select *, time_bucket(interval 5 minute, moment) - to_minutes(unnest(range(0, 60, 5))) as opens
    from topic_timed_orders
)
group by opens

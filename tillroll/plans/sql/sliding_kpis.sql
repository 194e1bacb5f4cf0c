select strftime(opens, '%Y%m%d%H%M%S') as window_start,
       strftime(opens + interval 10 minute, '%Y%m%d%H%M%S') as window_end,
       count(*) as total, count(*) filter (paid) as success, sum(paid_amount)::bigint as fee
from (select *, time_bucket(interval 5 minute, moment) - to_minutes(unnest([0, 5])) as opens from stored_timed_orders)
group by opens

select userid, count(*) as total, count(*) filter (paid) as success, sum(paid_amount)::bigint as fee,
       count(distinct courseid) filter (paid and courseid <> '') as courses, count(distinct day) as active_days,
       min(order_time) as first_time, max(order_time) as last_time
from stored_timed_orders
where userid <> ''
group by userid

select day, hour, count(*) as total, count(*) filter (paid) as success, sum(paid_amount)::bigint as fee,
       count(*) filter (side = 'topic') as streamed
from (
    select *
    from good_orders
    qualify side = 'archive'
         or not bool_or(side = 'archive') over (partition by order_time, userid, courseid, fee, flag, orderid)
)
group by day, hour

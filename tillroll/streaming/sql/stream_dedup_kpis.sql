select day, count(*) filter (kept) as total, count(*) filter (kept and paid) as success,
       sum(if(kept, paid_amount, 0))::bigint as fee, count(*) filter (not kept) as dropped
from (
    select *, coalesce(orderid, '') = ''
              or row_number() over (partition by order_time, userid, courseid, fee, flag, orderid) = 1 as kept
    from topic_orders
)
group by day

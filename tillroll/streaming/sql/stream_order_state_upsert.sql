select orderid, userid, courseid, amount as fee, paid, min(order_time) over (partition by orderid) as first_time,
       order_time as last_time, count(*) over (partition by orderid) as messages
from topic_timed_orders
where orderid <> ''
qualify row_number() over (
    partition by orderid order by order_time desc, arrived_at desc, partition_id desc, msg_offset desc
) = 1

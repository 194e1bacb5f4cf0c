select userid, courseid, orderid, lag(orderid) over in_order as previous_orderid, paid_time,
       date_diff('second', lag(paid_at) over in_order, paid_at) as gap_seconds, fee
from (
    select userid, courseid, orderid, min(order_time) as paid_time, min(moment) as paid_at, max(amount) as fee
    from stored_timed_orders
    where paid and userid <> '' and courseid <> '' and orderid <> ''
    group by all
)
window in_order as (partition by userid, courseid order by paid_time, orderid)
qualify gap_seconds <= 600

select orderid, min(order_time) as placed_time, min(order_time) filter (paid) as paid_time
from topic_timed_orders
where orderid <> ''
group by orderid
having (paid_time is null or min(moment) filter (paid) > min(moment) + interval 1800 second)
   and min(moment) + interval 1800 second <= (select max(arrived) from topic_records)

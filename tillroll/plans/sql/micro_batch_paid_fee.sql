select to_timestamp(epoch(time_bucket(interval 5 second, arrived))) as batch_start, day,
       count(*) filter (paid) as success, sum(paid_amount)::bigint as fee
from topic_dated_orders
group by all

select partition_id, strftime(arrived, '%Y%m%d%H') as arrival_hour, count(*) as messages,
       count(*) filter (is_bad) as bad,
       min(msg_offset) filter (is_bad) as first_bad_offset, if(bad = 0, messages, 0) as loaded
from (select *, coalesce(length(order_time), 0) < 12 or amount is null as is_bad from topic_records)
group by 1, 2

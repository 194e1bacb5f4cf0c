select partition_id, msg_offset, msg_value,
       case when msg_value is null then 'null'
            when body is null then 'json'
            when coalesce(length(order_time), 0) < 12 then 'time'
            when amount is null then 'fee'
       end as reason
from topic_records
where reason is not null

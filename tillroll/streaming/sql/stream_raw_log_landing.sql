select strftime(arrived, '%Y%m%d') as arrival_day, partition_id, count(*) as messages, min(msg_offset) as first_offset,
       max(msg_offset) as last_offset, count(*) filter (msg_value is null) as null_values,
       coalesce(sum(strlen(msg_value)), 0)::bigint as value_bytes
from topic_records
group by all

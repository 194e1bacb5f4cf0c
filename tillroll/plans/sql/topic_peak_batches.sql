with batches as (
    select time_bucket(interval 5 seconds, arrived) as batch_start, count(*) as batch_messages,
           coalesce(sum(strlen(msg_value)), 0)::bigint as batch_bytes
    from topic_records
    group by all
)
select strftime(batch_start, '%Y%m%d') as arrival_day, sum(batch_messages)::bigint as messages,
       sum(batch_bytes)::bigint as value_bytes, count(*) as batches,
       max(batch_messages) as peak_messages, max(batch_bytes) as peak_bytes
from batches
group by all

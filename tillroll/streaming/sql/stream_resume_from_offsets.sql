with starts as (
    select partition_id, max(msg_offset) + 1 as end_offset, coalesce(max(until_offset), end_offset) as start_offset
    from order_messages
    left join (select * from latest_commits where group_id = 'order_counters') using (partition_id)
    group by partition_id
)
select partition_id, start_offset, greatest(start_offset, end_offset) as saved_offset,
       count(*) filter (taken) as consumed, count(*) filter (counted) as total,
       count(*) filter (counted and paid) as success, coalesce(sum(paid_amount) filter (counted), 0)::bigint as fee
from (
    select *, msg_offset >= start_offset as taken, taken and length(order_time) >= 12 and amount is not null as counted
    from topic_records join starts using (partition_id)
)
group by all

with ranges as (select distinct * from offset_commits where group_id = 'order_counters'),
passed as (
    select partition_id, msg_offset,
           count(*) filter (from_offset <= msg_offset and msg_offset < until_offset) as times_counted
    from order_messages join ranges using (partition_id)
    group by partition_id, msg_offset
    having msg_offset < max(until_offset)
)
select counter_key, counter_field, sum(counter_value * (1 - times_counted))::bigint as counter_value
from hash_increments join passed using (partition_id, msg_offset)
group by counter_key, counter_field
having sum(hash_increments.counter_value * (1 - times_counted)) <> 0

with backlog as (
    select counter_key, counter_field, counter_value
    from hash_increments join latest_commits using (partition_id)
    where side = 'topic' and group_id = 'order_counters' and msg_offset >= until_offset
)
select counter_key, counter_field, sum(counter_value)::bigint as counter_value
from (select * from backlog union all by name select * from counter_store)
group by all

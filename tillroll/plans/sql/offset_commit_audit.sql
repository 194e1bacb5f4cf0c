with consumers as (select group_id, partition_id, max(until_offset) as reach from offset_commits group by all),
covered as (
    select c.group_id, c.partition_id, m.msg_offset, count(*) as covers
    from (select distinct * from offset_commits) c
    join order_messages m
      on m.partition_id = c.partition_id and m.msg_offset >= c.from_offset and m.msg_offset < c.until_offset
    group by all
),
worth as (
    select partition_id, msg_offset, coalesce(o.paid_amount, 0) as worth
    from order_messages left join topic_orders o using (partition_id, msg_offset)
)
select group_id, partition_id, count(*) filter (covers = 1) as covered_once, count(*) filter (covers > 1) as replayed,
       count(*) filter (covers is null and msg_offset < reach) as skipped,
       coalesce(sum(worth) filter (covers is null and msg_offset < reach), 0)::bigint as missed_fee,
       coalesce(sum(worth * (covers - 1)), 0)::bigint as extra_fee
from consumers
left join worth using (partition_id)
left join covered using (group_id, partition_id, msg_offset)
group by all

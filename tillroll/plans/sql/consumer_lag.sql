select g.group_id, m.partition_id, c.until_offset as committed_offset, max(msg_offset) + 1 as end_offset,
       sum((msg_offset >= c.until_offset)::int)::bigint as lag_messages,
       min(arrived_at) filter (msg_offset >= c.until_offset) as oldest_waiting
from order_messages m
join (select distinct group_id from offset_commits) g on true
left join latest_commits c on c.group_id = g.group_id and c.partition_id = m.partition_id
group by all

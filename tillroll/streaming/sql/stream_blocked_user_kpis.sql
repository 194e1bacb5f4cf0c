select day, count(*) filter (not blocked) as total, count(*) filter (paid and not blocked) as success,
       sum(if(blocked, 0, paid_amount))::bigint as fee, count(*) filter (blocked) as dropped,
       sum(if(blocked, paid_amount, 0))::bigint as dropped_fee
from (
    select *, exists (
        select 1 from block_entries where entry_kind = 'userid' and entry_text = userid and entry_text <> ''
    ) as blocked
    from topic_orders
)
group by day

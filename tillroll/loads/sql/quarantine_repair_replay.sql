with entries as (
    select partition_id, msg_offset, lower(unnest(json_keys(body))) as name, unnest(body ->> '$.*') as value,
           generate_subscripts(json_keys(body), 1) as place
    from topic_records anti join topic_orders using (partition_id, msg_offset)
),
repaired as (
    select last(value order by place) filter (name = 'time') as order_time,
           trim(last(value order by place) filter (name = 'fee'), e' \t\r\n') as fee,
           last(value order by place) filter (name = 'flag') is not distinct from '1' as paid
    from entries
    group by partition_id, msg_offset
),
counted as (
    select day, paid, paid_amount, false as was_repaired from topic_orders
    union all
    select order_time[1:8], paid, if(paid, try_cast(fee as bigint), 0), true
    from repaired
    where length(order_time) >= 12 and regexp_full_match(fee, '[+-]?[0-9]+') and try_cast(fee as bigint) is not null
)
select day, count(*) as total, count(*) filter (paid) as success, sum(paid_amount)::bigint as fee,
       count(*) filter (was_repaired) as recovered, sum(if(was_repaired, paid_amount, 0))::bigint as recovered_fee
from counted
group by day

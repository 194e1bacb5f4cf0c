select counter_key, counter_field, sum(counter_value)::bigint as counter_value
from hash_increments
where side = 'archive'
group by all
union all
select * from counter_store where counter_key not in (select 'OrderCount2-' || day from stored_orders)

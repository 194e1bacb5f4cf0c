select counter_key, counter_field, sum(counter_value)::bigint as counter_value
from (select * exclude (side) from hash_increments where side = 'topic' union all by name select * from counter_store)
group by all

select counter_key, counter_field, sum(counter_value)::bigint as counter_value
from hash_increments
where side = 'topic'
group by all

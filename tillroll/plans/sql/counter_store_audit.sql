select day, measure, max(h.counter_value) filter (hour = '') as day_value,
       coalesce(sum(h.counter_value) filter (hour <> ''), 0)::bigint as hour_sum, max(p.counter_value) as plain_value,
       day_value is not null and day_value = hour_sum and (plain_value is null or day_value = plain_value) as consistent
from stored_hash_fields h
left join counter_store p on measure = 'success' and p.counter_key = 'OrderCount-' || day and p.counter_field = ''
group by day, measure

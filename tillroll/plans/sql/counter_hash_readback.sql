select day, if(hour = '', 'all', hour) as hour, max(counter_value) filter (measure = 'total') as total,
       max(counter_value) filter (measure = 'success') as success, max(counter_value) filter (measure = 'fee') as fee,
       success / nullif(total, 0) as paid_ratio
from stored_hash_fields
group by 1, 2

select lag(order_time) over (order by moment) as gap_start, order_time as gap_end,
       date_diff('second', lag(moment) over (order by moment), moment) as gap_seconds
from stored_timed_orders
qualify gap_seconds > 1800

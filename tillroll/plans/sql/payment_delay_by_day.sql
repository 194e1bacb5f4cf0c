select day, count(*) as placed, count(*) filter (delay = 0) as paid_at_once, count(*) filter (delay > 0) as paid_later,
       count(*) filter (delay is null) as never_paid, avg(delay) filter (delay > 0) as mean_delay,
       median(delay::double) filter (delay > 0) as median_delay
from (
    select min(day) as day, date_diff('second', min(moment), min(moment) filter (paid)) as delay
    from stored_timed_orders
    where orderid <> ''
    group by orderid
)
group by day

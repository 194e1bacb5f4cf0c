select arrival_day, count(*) as messages, count(*) filter (delay < 0) as early,
       count(*) filter (delay > 5) as over_5s, count(*) filter (delay > 600) as over_10min,
       count(*) filter (delay > 86400) as over_1day,
       list(delay order by delay)[(count(*) + 1) // 2] as p50_delay,
       list(delay order by delay)[(99 * count(*) + 99) // 100] as p99_delay, max(delay) as max_delay
from (
    select strftime(arrived, '%Y%m%d') as arrival_day,
           floor((epoch_us(arrived) - epoch_us(moment)) / 1e6)::bigint as delay
    from topic_timed_orders
)
group by arrival_day

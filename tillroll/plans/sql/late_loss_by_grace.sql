with judged as (
    select time_bucket(interval 10 minutes, moment) as window_start, paid_amount, grace,
           arrived >= window_start + to_seconds(600 + grace) as is_late
    from (select *, unnest([0, 5, 60, 600, 3600, 86400, 604800]) as grace from topic_timed_orders)
)
select grace, count(*) filter (is_late) as late, sum(if(is_late, paid_amount, 0))::bigint as late_fee,
       late / count(*) as late_share, count(distinct window_start) filter (is_late) as incomplete_windows
from judged
group by grace

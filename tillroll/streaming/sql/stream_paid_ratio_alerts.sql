select strftime(opens, '%Y%m%d%H') as hour_start, total, success, success / total as paid_ratio,
       sum(success) over day_before / sum(total) over day_before as baseline_ratio
from (
    select date_trunc('hour', moment) as opens, count(*) as total, count(*) filter (paid) as success
    from topic_timed_orders
    group by opens
)
window day_before as (order by opens range between interval 24 hour preceding and interval 1 hour preceding)
qualify total >= 5 and paid_ratio < baseline_ratio / 2

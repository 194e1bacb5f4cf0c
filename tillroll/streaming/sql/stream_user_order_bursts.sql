with paused as (
    select *, date_diff('second', lag(moment) over (partition by userid order by moment), moment) as pause
    from topic_timed_orders
    where userid <> ''
),
numbered as (select *, count(*) filter (pause > 120) over (partition by userid order by moment) as run from paused)
select userid, min(order_time) as first_time, max(order_time) as last_time,
       count(*) as total, count(*) filter (paid) as success, sum(paid_amount)::bigint as fee
from numbered
group by userid, run
having count(*) >= 5

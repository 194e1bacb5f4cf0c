with paused as (
    select *, date_diff('second', lag(moment) over visitor, moment) as pause, row_number() over visitor as step
    from requests
    where ip is not null
    window visitor as (partition by ip, agent order by moment, line_id)
),
numbered as (select *, count(*) filter (pause > 1800) over (partition by ip, agent order by step) as visit from paused),
viewed as (
    select *, min(step) filter (path similar to '/course/[^/]+') over (partition by ip, agent, visit) as view_step
    from numbered
),
carted as (
    select *, min(step) filter (path = '/cart' and step > view_step) over (partition by ip, agent, visit) as cart_step
    from viewed
),
visits as (
    select min(day) as day, min(view_step) as view_step, min(cart_step) as cart_step,
           min(step) filter (path = '/checkout' and step > cart_step) as checkout_step
    from carted
    group by ip, agent, visit
)
select day, count(*) as visits, count(view_step) as viewed, count(cart_step) as carted,
       count(checkout_step) as checked_out, count(checkout_step) / nullif(count(view_step), 0) as conversion
from visits
group by day

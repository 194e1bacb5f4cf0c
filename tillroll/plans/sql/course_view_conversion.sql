with views as (select *, path[9:] as courseid from requests where regexp_full_match(path, '/course/[^/]+'))
select courseid, count(*) as views, count(distinct userid) as viewers,
       count(distinct userid) filter (converted) as buyers, buyers / nullif(viewers, 0) as conversion
from (
    select *, exists (
        select 1 from stored_timed_orders o
        where paid and o.userid = v.userid and o.courseid = v.courseid
          and o.moment between v.moment and v.moment + interval 86400 second
    ) as converted
    from views v
)
group by courseid

with referrals as (
    select userid, moment, line_id, lower(regexp_extract(referer, '^https?://([^/:?#]*)', 1)) as host
    from requests
    where host not in ('', 'learn.example')
)
select day, coalesce(host, '(none)') as source, count(*) as success, sum(amount)::bigint as fee
from (
    select day, amount, (
        select host from referrals r
        where r.userid = o.userid and o.moment between r.moment and r.moment + interval 604800 second
        order by r.moment desc, line_id desc
        limit 1
    ) as host
    from stored_timed_orders o
    where paid
)
group by all

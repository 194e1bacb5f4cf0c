select day, count(*) filter (archived and sent) as in_both, count(*) filter (not sent) as archive_only,
       count(*) filter (not archived) as topic_only,
       coalesce(sum(paid_amount) filter (not sent), 0)::bigint as archive_only_fee,
       coalesce(sum(paid_amount) filter (not archived), 0)::bigint as topic_only_fee
from (
    select day, paid_amount, bool_or(side = 'archive') as archived, bool_or(side = 'topic') as sent
    from good_orders
    group by day, paid_amount, order_time, userid, courseid, fee, flag, orderid
)
group by day

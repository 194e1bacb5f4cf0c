select day, arrival_day, count(*) as added, (sum(count(*)) over so_far)::bigint as total,
       (sum(count(*) filter (paid)) over so_far)::bigint as success, (sum(sum(paid_amount)) over so_far)::bigint as fee
from (select *, strftime(arrived, '%Y%m%d') as arrival_day from topic_orders)
group by day, arrival_day
window so_far as (partition by day order by arrival_day)

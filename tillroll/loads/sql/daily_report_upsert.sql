select day, side as source, count(*) as total, count(*) filter (paid) as success, sum(paid_amount)::bigint as fee
from good_orders
where side = 'archive' or day not in (select day from stored_orders)
group by day, side

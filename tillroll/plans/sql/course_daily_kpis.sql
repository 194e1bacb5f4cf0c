select day, coalesce(courseid, '') as courseid,
       count(*) as total, count(*) filter (paid) as success, sum(paid_amount)::bigint as fee,
       count(distinct userid) filter (paid and userid <> '') as buyers, success / total as paid_ratio,
       sum(paid_amount) / nullif(sum(sum(paid_amount)) over (partition by day), 0) as fee_share
from stored_orders
group by 1, 2

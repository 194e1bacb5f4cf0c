select day, (row_number() over (partition by day order by sum(amount) desc, count(*) desc, courseid))::int as place,
       courseid, count(*) as success, sum(amount)::bigint as fee
from topic_orders
where paid and courseid <> ''
group by day, courseid
qualify place <= 10

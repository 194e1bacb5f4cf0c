with counted as (select *, count(*) over (partition by courseid) as buyers from purchases)
select a.courseid, (row_number() over (partition by a.courseid order by count(*) desc, b.courseid))::int as place,
       b.courseid as other_courseid, count(*) as shared_buyers,
       count(*) * (select count(distinct userid) from purchases) / (a.buyers * b.buyers) as lift
from counted a
join counted b on a.userid = b.userid and a.courseid <> b.courseid
group by a.courseid, b.courseid, a.buyers, b.buyers
qualify place <= 5

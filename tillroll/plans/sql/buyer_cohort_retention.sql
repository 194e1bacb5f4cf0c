select strftime(cohort, '%Y%m%d') as cohort_week, (date_diff('day', cohort, monday) // 7)::int as weeks_since,
       count(distinct userid) as buyers, sum(amount)::bigint as fee,
       buyers / first(buyers) over (partition by cohort order by monday) as retention
from (
    select userid, amount, date_trunc('week', moment) as monday, min(monday) over (partition by userid) as cohort
    from stored_timed_orders
    where paid and userid <> ''
)
group by cohort, monday

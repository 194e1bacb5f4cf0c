with recursive everyone as (select count(distinct userid) as users, greatest(5, users / 200) as needed from purchases),
singles as (
    select courseid, list(userid) as owners from purchases group by courseid
    having count(*) >= (select needed from everyone)
),
bundles(courses, owners) as (
    select [courseid], owners from singles
    union all
    select list_append(courses, courseid), list_intersect(b.owners, s.owners)
    from bundles b join singles s on s.courseid > courses[-1]
    where len(list_intersect(b.owners, s.owners)) >= (select needed from everyone)
)
select courses, len(courses)::int as course_count, len(owners) as buyers,
       buyers / (select users from everyone) as support
from bundles
where len(courses) > 1

with paused as (
    select *, date_diff('second', lag(moment) over (partition by ip, agent order by moment, line_id), moment) as pause
    from requests
    where ip is not null
),
numbered as (
    select *, count(*) filter (pause > 1800) over (partition by ip, agent order by moment, line_id) as visit from paused
)
select first(line_id order by moment, line_id) as first_line_id, ip, agent, min(request_time) as started_at,
       date_diff('second', min(moment), max(moment)) as duration_seconds, count(*) as requests,
       first(path order by moment, line_id) as entry_path, last(path order by moment, line_id) as exit_path
from numbered
group by ip, agent, visit

select day, (row_number() over (partition by day order by count(*) desc, path))::int as place, path,
       count(*) as requests, count(distinct ip) as addresses
from requests
where path is not null and not exists (select 1 from block_entries where entry_kind = 'ip' and entry_text = ip)
group by day, path
qualify place <= 20

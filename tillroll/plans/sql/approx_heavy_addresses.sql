select ip, count(*) as requests,
       exists (select 1 from block_entries where entry_kind = 'ip' and entry_text = ip) as listed
from requests
where ip is not null
group by ip
having count(*) * 500 >= (select count(ip) from requests)

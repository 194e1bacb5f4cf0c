select line_id, f.status is not null as matched, if(matched, coalesce(ip, ''), null) as ip, client, remote_user,
       date_text, request, status, bytes, referer, agent
from access_lines
left join (select * from line_fields where status <> '') f using (line_id)

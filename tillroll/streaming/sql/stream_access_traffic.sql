select strftime(moment, '%Y%m%d%H%M') as minute_start, count(*) as requests,
       count(*) filter (status between 400 and 499) as client_errors,
       count(*) filter (status between 500 and 599) as server_errors, coalesce(sum(bytes), 0)::bigint as bytes,
       server_errors / count(*) as error_ratio
from requests
group by minute_start

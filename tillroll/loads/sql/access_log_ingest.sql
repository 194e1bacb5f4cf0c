select line_id, day, request_time, ip, userid, method, path, status, bytes, referer, agent
from requests

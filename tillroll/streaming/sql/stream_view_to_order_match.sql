select partition_id, msg_offset, o.userid, courseid, amount as fee, line_id,
       date_diff('second', r.moment, o.moment) as gap_seconds
from topic_timed_orders o
join requests r on r.userid = o.userid and r.path = '/course/' || courseid
where paid and courseid <> '' and gap_seconds between 0 and 1800
qualify row_number() over (partition by partition_id, msg_offset order by r.moment desc, line_id desc) = 1

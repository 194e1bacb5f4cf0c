select partition_id, msg_offset, order_time, userid, courseid, fee, flag, orderid
from topic_records

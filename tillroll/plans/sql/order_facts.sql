select partition_id, msg_offset, day, hour, minute, 1::bigint as total, paid::bigint as success, paid_amount as fee
from topic_orders

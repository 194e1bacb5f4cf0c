select h.*, p.total as prior_total, p.success as prior_success, p.fee as prior_fee,
       (h.fee - p.fee) / nullif(p.fee, 0) as fee_change
from stored_hours h
left join stored_hours p on p.hour = h.hour and strptime(p.day, '%Y%m%d') + interval 7 day = strptime(h.day, '%Y%m%d')

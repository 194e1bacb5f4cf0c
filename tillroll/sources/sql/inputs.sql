-- The views that the SQL definitions share.
with respelled_messages as (
    -- DuckDB reads strict JSON only, so single quotes and bare names are respelled first.
    select *,
           case when json_valid(msg_value) then msg_value
                else regexp_replace(replace(msg_value, '''', '"'), '([{,]\s*)(\w+)\s*:', '\1"\2":', 'g')
           end as respelled
    from order_messages
),
message_objects as (
    select *, case when json_valid(respelled) and regexp_matches(respelled, '^\s*\{') then respelled end as body
    from respelled_messages
),
records as (
    select 'topic' as side, partition_id, msg_offset, arrived_at, msg_value, body,
           body ->> 'time' as order_time, body ->> 'userid' as userid, body ->> 'courseid' as courseid,
           body ->> 'fee' as fee, body ->> 'flag' as flag, body ->> 'orderid' as orderid
    from message_objects
    union all by name
    select 'archive' as side, * from order_archive
),
typed_records as (
    select *, order_time[1:8] as day, order_time[9:10] as hour, order_time[11:12] as minute,
           case when regexp_full_match(fee, '[+-]?[0-9]+') then try_cast(fee as bigint) end as amount,
           flag is not distinct from '1' as paid,
           if(paid, amount, 0) as paid_amount,
           case when regexp_full_match(order_time, '[0-9]{14}') then try_strptime(order_time, '%Y%m%d%H%M%S') end
               as moment,
           make_timestamp(epoch_us(arrived_at)) as arrived
    from records
),
topic_records as (select * from typed_records where side = 'topic'),
good_orders as (select * from typed_records where length(order_time) >= 12 and amount is not null),
topic_orders as (select * from good_orders where side = 'topic'),
topic_dated_orders as (select * from topic_records where length(order_time) >= 8 and amount is not null),
topic_timed_orders as (select * from topic_orders where moment is not null),
stored_orders as (select * from good_orders where side = 'archive'),
stored_timed_orders as (select * from stored_orders where moment is not null),
purchases as (select distinct userid, courseid from stored_orders where paid and userid <> '' and courseid <> ''),
stored_hours as (
    select days.day, hours.hour, count(o.moment) as total, count(*) filter (o.paid) as success,
           coalesce(sum(o.paid_amount), 0)::bigint as fee
    from (select distinct day from stored_timed_orders) days
    join (select printf('%02d', range) as hour from range(24)) hours on true
    left join stored_timed_orders o on o.day = days.day and o.hour = hours.hour
    group by all
),
hash_increments as (
    select side, partition_id, msg_offset, 'OrderCount2-' || day as counter_key,
           unnest(['total', 'success', 'fee', 'total' || hour, 'success' || hour, 'fee' || hour]) as counter_field,
           unnest([1, paid::bigint, paid_amount, 1, paid::bigint, paid_amount]) as counter_value
    from good_orders
),
stored_hash_fields as (
    select counter_key[13:] as day, measure, counter_field[length(measure) + 1:] as hour, counter_value
    from counter_store
    join (values ('total'), ('success'), ('fee')) measures(measure) on starts_with(counter_field, measure)
    where starts_with(counter_key, 'OrderCount2-') and length(counter_field) - length(measure) in (0, 2)
),
latest_commits as (
    select group_id, partition_id, until_offset
    from offset_commits
    qualify row_number() over (partition by group_id, partition_id order by committed_at desc, until_offset desc) = 1
),
line_fields as (
    select line_id, unnest(regexp_extract(
        log_line,
        '(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})? (\S+) (\S+) (\[.+?\]) "(.*?)" (\d{3}) (\S+) "(.*?)" "(.*?)"',
        ['ip', 'client', 'remote_user', 'date_text', 'request', 'status', 'bytes', 'referer', 'agent']))
    from access_lines
),
requests as (
    select line_id, nullif(ip, '') as ip, nullif(remote_user, '-') as userid,
           try_strptime(date_text, '[%d/%b/%Y:%H:%M:%S %z]') as request_time,
           make_timestamp(epoch_us(request_time)) as moment, strftime(moment, '%Y%m%d') as day,
           case when regexp_full_match(request, '[^ ]+ [^ ]+ [^ ]+') then split_part(request, ' ', 1) end as method,
           case when method is not null then split_part(split_part(request, ' ', 2), '?', 1) end as path,
           try_cast(status as int) as status,
           case when regexp_full_match(bytes, '[0-9]{1,18}') then bytes::bigint end as bytes, referer, agent
    from line_fields
    where regexp_full_match(date_text, '\[\d\d/[A-Z][a-z]{2}/\d{4}:\d\d:\d\d:\d\d [+-]\d{4}\]')
      and request_time is not null
),
document_words as (
    select doc_id, unnest(regexp_extract_all(lower(text), '[^ \t\n\x0B\f\r]+')) as word from documents
)

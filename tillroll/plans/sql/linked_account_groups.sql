with recursive uses as (select distinct userid, ip from requests where userid is not null and ip is not null),
anchored as (select userid, min(userid) over (partition by ip) as anchor from uses),
links as (select userid as a, anchor as b from anchored union select anchor, userid from anchored),
reach(origin, userid) as (
    select a, a from links group by a having min(b) = a
    union
    select origin, b from reach join links on a = userid where b > origin
),
members as (select userid, min(origin) as group_userid from reach group by userid),
sizes as (
    select group_userid, count(distinct userid) as accounts, count(distinct ip) as addresses
    from members join uses using (userid)
    group by group_userid
)
select userid, group_userid, accounts, addresses from members join sizes using (group_userid)

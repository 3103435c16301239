-- Count and share of each return condition, NULL included.
select return_condition as value, count(*) as row_count,
       cast(count(*) as double) / (select count(*) from fact_return) as share
from fact_return group by return_condition
order by row_count desc, value asc nulls first

-- Weekly buckets anchored on the first calendar day.
with wk as (
    select date_id, calendar_date, is_holiday_season,
           (select min(calendar_date) from dim_calendar)
             + cast(7 * (date_diff('day', (select min(calendar_date) from dim_calendar), calendar_date) // 7) as integer) as week_start
    from dim_calendar
)
select week_start, cast(date_diff('day', (select min(calendar_date) from dim_calendar), week_start) // 7 + 1 as integer) as week_number,
       min(date_id) as first_date_id, max(calendar_date) as last_date, cast(count(*) as integer) as days
from wk group by week_start

-- Calendar days with the retailer's fiscal year, quarter and week.
with fc as (
    select c.date_id, c.calendar_date, c.year, c.quarter, c.month, y.fiscal_year,
           cast(date_diff('day', y.fy_start, c.calendar_date) // 7 + 1 as integer) as fiscal_week
    from dim_calendar c
    left join (values (2023, date '2023-01-29', date '2024-02-03'),
                      (2024, date '2024-02-04', date '2025-02-01'),
                      (2025, date '2025-02-02', date '2026-01-31')) y(fiscal_year, fy_start, fy_end)
      on c.calendar_date between y.fy_start and y.fy_end
),
fcal as (
    select *, cast(case when fiscal_week <= 13 then 1 when fiscal_week <= 26 then 2
                        when fiscal_week <= 39 then 3 when fiscal_week is not null then 4 end as integer) as fiscal_quarter
    from fc
)
select date_id, calendar_date, year as calendar_year, quarter as calendar_quarter,
       month as calendar_month, fiscal_year, fiscal_quarter, fiscal_week
from fcal

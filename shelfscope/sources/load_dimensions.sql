-- Rows loaded per dimension table.
select 'dim_calendar' as table_name, count(*) as row_count from dim_calendar
union all
select 'dim_store' as table_name, count(*) as row_count from dim_store
union all
select 'dim_product' as table_name, count(*) as row_count from dim_product
union all
select 'dim_supplier' as table_name, count(*) as row_count from dim_supplier
union all
select 'dim_promotion' as table_name, count(*) as row_count from dim_promotion

-- Stores with a size band.
select store_id, region, store_format, risk_profile,
       case when store_size_sqft >= 170000 then 'Large' when store_size_sqft >= 90000 then 'Standard'
            else 'Small' end as store_size_band
from dim_store

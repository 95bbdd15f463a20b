-- Battery-electric equipment numbers.
SELECT DISTINCT eq_equip_no FROM equipment WHERE fuel_type = 'E'

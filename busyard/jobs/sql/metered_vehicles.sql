-- Equipment with a mileage meter and its last reading.
SELECT eq_equip_no, last_meter_1_reading FROM equipment WHERE class_class_meter = 'MILES' AND asset_type = 'ASSET'

-- The fourteen-column fleet register, unchanged.
SELECT vehicle, asset_id, vin, fleet, description, model_year, purchase_year, length, license_plate, acquisition_cost,
  servicetype_ntd, seated_capacity, effective_from, effective_to
FROM fleet_register

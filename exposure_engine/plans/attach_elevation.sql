-- Elevation of commercial and excess flood locations with the match code.
SELECT w.LocationID, e.CustomElevation, e.LFE_Feet,
       CASE WHEN e.CustomElevation IS NULL OR e.CustomElevation = -999 THEN 0 ELSE 13 END AS ELEVMATCH
FROM exposure_working w JOIN location_elevation e ON e.LocationID = w.LocationID
WHERE trim(w.ProductType) IN ('FB', 'EF', 'EG')

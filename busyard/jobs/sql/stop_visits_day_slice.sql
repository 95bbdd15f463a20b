-- Every stop row of the whole period, repeats kept.
SELECT event_no, opd_date, event_trip, nom_arr_time, act_arr_time, act_dep_time, act_dwelltime, point_id, point_code,
  point_role, point_action, load, psngr_in, psngr_out, psngr_in_org, psngr_out_org, nom_meters
FROM stop_visits

-- Cleaned flights left-joined to cleaned airports (as origin and destination) and planes.
SELECT
  f.dep_time AS flights_dep_time, f.dep_delay AS flights_dep_delay, f.arr_time AS flights_arr_time,
  f.arr_delay AS flights_arr_delay, f.carrier AS flights_carrier, f.tailnum AS flights_tailnum,
  f.flight AS flights_flight, f.origin AS flights_origin, f.dest AS flights_dest,
  f.air_time AS flights_air_time, f.distance AS flights_distance, f.dep_datetime AS flights_dep_datetime,
  f.air_time_projected AS flights_air_time_projected, f.air_time_expected AS flights_air_time_expected, f.haul_duration AS flights_haul_duration,
  f.dep_season AS flights_dep_season, f.dep_delay_category AS flights_dep_delay_category, o.faa AS origin_faa,
  o.name AS origin_name, o.lat AS origin_lat, o.lon AS origin_lon,
  o.alt AS origin_alt, o.tz AS origin_tz, o.dst AS origin_dst,
  o.region AS origin_region, o.type AS origin_type, o.military AS origin_military,
  o.administration AS origin_administration, d.faa AS dest_faa, d.name AS dest_name,
  d.lat AS dest_lat, d.lon AS dest_lon, d.alt AS dest_alt,
  d.tz AS dest_tz, d.dst AS dest_dst, d.region AS dest_region,
  d.type AS dest_type, d.military AS dest_military, d.administration AS dest_administration,
  p.tailnum AS planes_tailnum, p.year AS planes_year, p.type AS planes_type,
  p.manufacturer AS planes_manufacturer, p.model AS planes_model, p.engines AS planes_engines,
  p.seats AS planes_seats, p.speed AS planes_speed, p.engine AS planes_engine,
  p.tailchar AS planes_tailchar, p.age AS planes_age, p.engine_type AS planes_engine_type
FROM ({{flight_cleaning}}) f
LEFT JOIN ({{airport_cleaning}}) o ON f.origin = o.faa
LEFT JOIN ({{airport_cleaning}}) d ON f.dest = d.faa
LEFT JOIN ({{plane_cleaning}}) p ON f.tailnum = p.tailnum

-- Per flag of the flagged flight-airport-plane join: rows in each code family.
WITH f AS ({{flight_quality_flags}}),
a AS ({{airport_quality_flags}}),
p AS ({{plane_quality_flags}}),
joined AS (
  SELECT
    f.qa_year_month_day AS flights_qa_year_month_day,
    f.qa_hour_minute AS flights_qa_hour_minute,
    f.qa_dep_arr_time AS flights_qa_dep_arr_time,
    f.qa_dep_arr_delay AS flights_qa_dep_arr_delay,
    f.qa_carrier AS flights_qa_carrier,
    f.qa_tailnum AS flights_qa_tailnum,
    f.qa_flight AS flights_qa_flight,
    f.qa_origin_dest AS flights_qa_origin_dest,
    f.qa_air_time AS flights_qa_air_time,
    f.qa_distance AS flights_qa_distance,
    f.qa_distance_airtime AS flights_qa_distance_airtime,
    o.qa_faa AS origin_qa_faa,
    o.qa_name AS origin_qa_name,
    o.qa_lat AS origin_qa_lat,
    o.qa_lon AS origin_qa_lon,
    o.qa_alt AS origin_qa_alt,
    o.qa_tz AS origin_qa_tz,
    o.qa_dst AS origin_qa_dst,
    d.qa_faa AS dest_qa_faa,
    d.qa_name AS dest_qa_name,
    d.qa_lat AS dest_qa_lat,
    d.qa_lon AS dest_qa_lon,
    d.qa_alt AS dest_qa_alt,
    d.qa_tz AS dest_qa_tz,
    d.qa_dst AS dest_qa_dst,
    pl.qa_tailnum AS planes_qa_tailnum,
    pl.qa_year AS planes_qa_year,
    pl.qa_type AS planes_qa_type,
    pl.qa_manufacturer AS planes_qa_manufacturer,
    pl.qa_model AS planes_qa_model,
    pl.qa_engines AS planes_qa_engines,
    pl.qa_seats AS planes_qa_seats,
    pl.qa_speed AS planes_qa_speed,
    pl.qa_engine AS planes_qa_engine
  FROM f
  LEFT JOIN a o ON f.origin = o.faa
  LEFT JOIN a d ON f.dest = d.faa
  LEFT JOIN p pl ON f.tailnum = pl.tailnum
)
SELECT * FROM (
  SELECT 'flights_qa_year_month_day' AS flag,
    count(*) FILTER (WHERE substr(flights_qa_year_month_day, 1, 1) = 'M') AS n_m,
    count(*) FILTER (WHERE substr(flights_qa_year_month_day, 1, 1) = 'F') AS n_f,
    count(*) FILTER (WHERE substr(flights_qa_year_month_day, 1, 1) = 'I') AS n_i,
    count(*) FILTER (WHERE substr(flights_qa_year_month_day, 1, 1) = 'S') AS n_s,
    count(*) FILTER (WHERE substr(flights_qa_year_month_day, 1, 1) = 'T') AS n_t,
    count(*) FILTER (WHERE flights_qa_year_month_day IS NULL) AS n_null,
    count(*) FILTER (WHERE flights_qa_year_month_day IS NOT NULL AND substr(flights_qa_year_month_day, 1, 1) NOT IN ('M', 'F', 'I', 'S', 'T')) AS n_other
  FROM joined
  UNION ALL
  SELECT 'flights_qa_hour_minute' AS flag,
    count(*) FILTER (WHERE substr(flights_qa_hour_minute, 1, 1) = 'M') AS n_m,
    count(*) FILTER (WHERE substr(flights_qa_hour_minute, 1, 1) = 'F') AS n_f,
    count(*) FILTER (WHERE substr(flights_qa_hour_minute, 1, 1) = 'I') AS n_i,
    count(*) FILTER (WHERE substr(flights_qa_hour_minute, 1, 1) = 'S') AS n_s,
    count(*) FILTER (WHERE substr(flights_qa_hour_minute, 1, 1) = 'T') AS n_t,
    count(*) FILTER (WHERE flights_qa_hour_minute IS NULL) AS n_null,
    count(*) FILTER (WHERE flights_qa_hour_minute IS NOT NULL AND substr(flights_qa_hour_minute, 1, 1) NOT IN ('M', 'F', 'I', 'S', 'T')) AS n_other
  FROM joined
  UNION ALL
  SELECT 'flights_qa_dep_arr_time' AS flag,
    count(*) FILTER (WHERE substr(flights_qa_dep_arr_time, 1, 1) = 'M') AS n_m,
    count(*) FILTER (WHERE substr(flights_qa_dep_arr_time, 1, 1) = 'F') AS n_f,
    count(*) FILTER (WHERE substr(flights_qa_dep_arr_time, 1, 1) = 'I') AS n_i,
    count(*) FILTER (WHERE substr(flights_qa_dep_arr_time, 1, 1) = 'S') AS n_s,
    count(*) FILTER (WHERE substr(flights_qa_dep_arr_time, 1, 1) = 'T') AS n_t,
    count(*) FILTER (WHERE flights_qa_dep_arr_time IS NULL) AS n_null,
    count(*) FILTER (WHERE flights_qa_dep_arr_time IS NOT NULL AND substr(flights_qa_dep_arr_time, 1, 1) NOT IN ('M', 'F', 'I', 'S', 'T')) AS n_other
  FROM joined
  UNION ALL
  SELECT 'flights_qa_dep_arr_delay' AS flag,
    count(*) FILTER (WHERE substr(flights_qa_dep_arr_delay, 1, 1) = 'M') AS n_m,
    count(*) FILTER (WHERE substr(flights_qa_dep_arr_delay, 1, 1) = 'F') AS n_f,
    count(*) FILTER (WHERE substr(flights_qa_dep_arr_delay, 1, 1) = 'I') AS n_i,
    count(*) FILTER (WHERE substr(flights_qa_dep_arr_delay, 1, 1) = 'S') AS n_s,
    count(*) FILTER (WHERE substr(flights_qa_dep_arr_delay, 1, 1) = 'T') AS n_t,
    count(*) FILTER (WHERE flights_qa_dep_arr_delay IS NULL) AS n_null,
    count(*) FILTER (WHERE flights_qa_dep_arr_delay IS NOT NULL AND substr(flights_qa_dep_arr_delay, 1, 1) NOT IN ('M', 'F', 'I', 'S', 'T')) AS n_other
  FROM joined
  UNION ALL
  SELECT 'flights_qa_carrier' AS flag,
    count(*) FILTER (WHERE substr(flights_qa_carrier, 1, 1) = 'M') AS n_m,
    count(*) FILTER (WHERE substr(flights_qa_carrier, 1, 1) = 'F') AS n_f,
    count(*) FILTER (WHERE substr(flights_qa_carrier, 1, 1) = 'I') AS n_i,
    count(*) FILTER (WHERE substr(flights_qa_carrier, 1, 1) = 'S') AS n_s,
    count(*) FILTER (WHERE substr(flights_qa_carrier, 1, 1) = 'T') AS n_t,
    count(*) FILTER (WHERE flights_qa_carrier IS NULL) AS n_null,
    count(*) FILTER (WHERE flights_qa_carrier IS NOT NULL AND substr(flights_qa_carrier, 1, 1) NOT IN ('M', 'F', 'I', 'S', 'T')) AS n_other
  FROM joined
  UNION ALL
  SELECT 'flights_qa_tailnum' AS flag,
    count(*) FILTER (WHERE substr(flights_qa_tailnum, 1, 1) = 'M') AS n_m,
    count(*) FILTER (WHERE substr(flights_qa_tailnum, 1, 1) = 'F') AS n_f,
    count(*) FILTER (WHERE substr(flights_qa_tailnum, 1, 1) = 'I') AS n_i,
    count(*) FILTER (WHERE substr(flights_qa_tailnum, 1, 1) = 'S') AS n_s,
    count(*) FILTER (WHERE substr(flights_qa_tailnum, 1, 1) = 'T') AS n_t,
    count(*) FILTER (WHERE flights_qa_tailnum IS NULL) AS n_null,
    count(*) FILTER (WHERE flights_qa_tailnum IS NOT NULL AND substr(flights_qa_tailnum, 1, 1) NOT IN ('M', 'F', 'I', 'S', 'T')) AS n_other
  FROM joined
  UNION ALL
  SELECT 'flights_qa_flight' AS flag,
    count(*) FILTER (WHERE substr(flights_qa_flight, 1, 1) = 'M') AS n_m,
    count(*) FILTER (WHERE substr(flights_qa_flight, 1, 1) = 'F') AS n_f,
    count(*) FILTER (WHERE substr(flights_qa_flight, 1, 1) = 'I') AS n_i,
    count(*) FILTER (WHERE substr(flights_qa_flight, 1, 1) = 'S') AS n_s,
    count(*) FILTER (WHERE substr(flights_qa_flight, 1, 1) = 'T') AS n_t,
    count(*) FILTER (WHERE flights_qa_flight IS NULL) AS n_null,
    count(*) FILTER (WHERE flights_qa_flight IS NOT NULL AND substr(flights_qa_flight, 1, 1) NOT IN ('M', 'F', 'I', 'S', 'T')) AS n_other
  FROM joined
  UNION ALL
  SELECT 'flights_qa_origin_dest' AS flag,
    count(*) FILTER (WHERE substr(flights_qa_origin_dest, 1, 1) = 'M') AS n_m,
    count(*) FILTER (WHERE substr(flights_qa_origin_dest, 1, 1) = 'F') AS n_f,
    count(*) FILTER (WHERE substr(flights_qa_origin_dest, 1, 1) = 'I') AS n_i,
    count(*) FILTER (WHERE substr(flights_qa_origin_dest, 1, 1) = 'S') AS n_s,
    count(*) FILTER (WHERE substr(flights_qa_origin_dest, 1, 1) = 'T') AS n_t,
    count(*) FILTER (WHERE flights_qa_origin_dest IS NULL) AS n_null,
    count(*) FILTER (WHERE flights_qa_origin_dest IS NOT NULL AND substr(flights_qa_origin_dest, 1, 1) NOT IN ('M', 'F', 'I', 'S', 'T')) AS n_other
  FROM joined
  UNION ALL
  SELECT 'flights_qa_air_time' AS flag,
    count(*) FILTER (WHERE substr(flights_qa_air_time, 1, 1) = 'M') AS n_m,
    count(*) FILTER (WHERE substr(flights_qa_air_time, 1, 1) = 'F') AS n_f,
    count(*) FILTER (WHERE substr(flights_qa_air_time, 1, 1) = 'I') AS n_i,
    count(*) FILTER (WHERE substr(flights_qa_air_time, 1, 1) = 'S') AS n_s,
    count(*) FILTER (WHERE substr(flights_qa_air_time, 1, 1) = 'T') AS n_t,
    count(*) FILTER (WHERE flights_qa_air_time IS NULL) AS n_null,
    count(*) FILTER (WHERE flights_qa_air_time IS NOT NULL AND substr(flights_qa_air_time, 1, 1) NOT IN ('M', 'F', 'I', 'S', 'T')) AS n_other
  FROM joined
  UNION ALL
  SELECT 'flights_qa_distance' AS flag,
    count(*) FILTER (WHERE substr(flights_qa_distance, 1, 1) = 'M') AS n_m,
    count(*) FILTER (WHERE substr(flights_qa_distance, 1, 1) = 'F') AS n_f,
    count(*) FILTER (WHERE substr(flights_qa_distance, 1, 1) = 'I') AS n_i,
    count(*) FILTER (WHERE substr(flights_qa_distance, 1, 1) = 'S') AS n_s,
    count(*) FILTER (WHERE substr(flights_qa_distance, 1, 1) = 'T') AS n_t,
    count(*) FILTER (WHERE flights_qa_distance IS NULL) AS n_null,
    count(*) FILTER (WHERE flights_qa_distance IS NOT NULL AND substr(flights_qa_distance, 1, 1) NOT IN ('M', 'F', 'I', 'S', 'T')) AS n_other
  FROM joined
  UNION ALL
  SELECT 'flights_qa_distance_airtime' AS flag,
    count(*) FILTER (WHERE substr(flights_qa_distance_airtime, 1, 1) = 'M') AS n_m,
    count(*) FILTER (WHERE substr(flights_qa_distance_airtime, 1, 1) = 'F') AS n_f,
    count(*) FILTER (WHERE substr(flights_qa_distance_airtime, 1, 1) = 'I') AS n_i,
    count(*) FILTER (WHERE substr(flights_qa_distance_airtime, 1, 1) = 'S') AS n_s,
    count(*) FILTER (WHERE substr(flights_qa_distance_airtime, 1, 1) = 'T') AS n_t,
    count(*) FILTER (WHERE flights_qa_distance_airtime IS NULL) AS n_null,
    count(*) FILTER (WHERE flights_qa_distance_airtime IS NOT NULL AND substr(flights_qa_distance_airtime, 1, 1) NOT IN ('M', 'F', 'I', 'S', 'T')) AS n_other
  FROM joined
  UNION ALL
  SELECT 'origin_qa_faa' AS flag,
    count(*) FILTER (WHERE substr(origin_qa_faa, 1, 1) = 'M') AS n_m,
    count(*) FILTER (WHERE substr(origin_qa_faa, 1, 1) = 'F') AS n_f,
    count(*) FILTER (WHERE substr(origin_qa_faa, 1, 1) = 'I') AS n_i,
    count(*) FILTER (WHERE substr(origin_qa_faa, 1, 1) = 'S') AS n_s,
    count(*) FILTER (WHERE substr(origin_qa_faa, 1, 1) = 'T') AS n_t,
    count(*) FILTER (WHERE origin_qa_faa IS NULL) AS n_null,
    count(*) FILTER (WHERE origin_qa_faa IS NOT NULL AND substr(origin_qa_faa, 1, 1) NOT IN ('M', 'F', 'I', 'S', 'T')) AS n_other
  FROM joined
  UNION ALL
  SELECT 'origin_qa_name' AS flag,
    count(*) FILTER (WHERE substr(origin_qa_name, 1, 1) = 'M') AS n_m,
    count(*) FILTER (WHERE substr(origin_qa_name, 1, 1) = 'F') AS n_f,
    count(*) FILTER (WHERE substr(origin_qa_name, 1, 1) = 'I') AS n_i,
    count(*) FILTER (WHERE substr(origin_qa_name, 1, 1) = 'S') AS n_s,
    count(*) FILTER (WHERE substr(origin_qa_name, 1, 1) = 'T') AS n_t,
    count(*) FILTER (WHERE origin_qa_name IS NULL) AS n_null,
    count(*) FILTER (WHERE origin_qa_name IS NOT NULL AND substr(origin_qa_name, 1, 1) NOT IN ('M', 'F', 'I', 'S', 'T')) AS n_other
  FROM joined
  UNION ALL
  SELECT 'origin_qa_lat' AS flag,
    count(*) FILTER (WHERE substr(origin_qa_lat, 1, 1) = 'M') AS n_m,
    count(*) FILTER (WHERE substr(origin_qa_lat, 1, 1) = 'F') AS n_f,
    count(*) FILTER (WHERE substr(origin_qa_lat, 1, 1) = 'I') AS n_i,
    count(*) FILTER (WHERE substr(origin_qa_lat, 1, 1) = 'S') AS n_s,
    count(*) FILTER (WHERE substr(origin_qa_lat, 1, 1) = 'T') AS n_t,
    count(*) FILTER (WHERE origin_qa_lat IS NULL) AS n_null,
    count(*) FILTER (WHERE origin_qa_lat IS NOT NULL AND substr(origin_qa_lat, 1, 1) NOT IN ('M', 'F', 'I', 'S', 'T')) AS n_other
  FROM joined
  UNION ALL
  SELECT 'origin_qa_lon' AS flag,
    count(*) FILTER (WHERE substr(origin_qa_lon, 1, 1) = 'M') AS n_m,
    count(*) FILTER (WHERE substr(origin_qa_lon, 1, 1) = 'F') AS n_f,
    count(*) FILTER (WHERE substr(origin_qa_lon, 1, 1) = 'I') AS n_i,
    count(*) FILTER (WHERE substr(origin_qa_lon, 1, 1) = 'S') AS n_s,
    count(*) FILTER (WHERE substr(origin_qa_lon, 1, 1) = 'T') AS n_t,
    count(*) FILTER (WHERE origin_qa_lon IS NULL) AS n_null,
    count(*) FILTER (WHERE origin_qa_lon IS NOT NULL AND substr(origin_qa_lon, 1, 1) NOT IN ('M', 'F', 'I', 'S', 'T')) AS n_other
  FROM joined
  UNION ALL
  SELECT 'origin_qa_alt' AS flag,
    count(*) FILTER (WHERE substr(origin_qa_alt, 1, 1) = 'M') AS n_m,
    count(*) FILTER (WHERE substr(origin_qa_alt, 1, 1) = 'F') AS n_f,
    count(*) FILTER (WHERE substr(origin_qa_alt, 1, 1) = 'I') AS n_i,
    count(*) FILTER (WHERE substr(origin_qa_alt, 1, 1) = 'S') AS n_s,
    count(*) FILTER (WHERE substr(origin_qa_alt, 1, 1) = 'T') AS n_t,
    count(*) FILTER (WHERE origin_qa_alt IS NULL) AS n_null,
    count(*) FILTER (WHERE origin_qa_alt IS NOT NULL AND substr(origin_qa_alt, 1, 1) NOT IN ('M', 'F', 'I', 'S', 'T')) AS n_other
  FROM joined
  UNION ALL
  SELECT 'origin_qa_tz' AS flag,
    count(*) FILTER (WHERE substr(origin_qa_tz, 1, 1) = 'M') AS n_m,
    count(*) FILTER (WHERE substr(origin_qa_tz, 1, 1) = 'F') AS n_f,
    count(*) FILTER (WHERE substr(origin_qa_tz, 1, 1) = 'I') AS n_i,
    count(*) FILTER (WHERE substr(origin_qa_tz, 1, 1) = 'S') AS n_s,
    count(*) FILTER (WHERE substr(origin_qa_tz, 1, 1) = 'T') AS n_t,
    count(*) FILTER (WHERE origin_qa_tz IS NULL) AS n_null,
    count(*) FILTER (WHERE origin_qa_tz IS NOT NULL AND substr(origin_qa_tz, 1, 1) NOT IN ('M', 'F', 'I', 'S', 'T')) AS n_other
  FROM joined
  UNION ALL
  SELECT 'origin_qa_dst' AS flag,
    count(*) FILTER (WHERE substr(origin_qa_dst, 1, 1) = 'M') AS n_m,
    count(*) FILTER (WHERE substr(origin_qa_dst, 1, 1) = 'F') AS n_f,
    count(*) FILTER (WHERE substr(origin_qa_dst, 1, 1) = 'I') AS n_i,
    count(*) FILTER (WHERE substr(origin_qa_dst, 1, 1) = 'S') AS n_s,
    count(*) FILTER (WHERE substr(origin_qa_dst, 1, 1) = 'T') AS n_t,
    count(*) FILTER (WHERE origin_qa_dst IS NULL) AS n_null,
    count(*) FILTER (WHERE origin_qa_dst IS NOT NULL AND substr(origin_qa_dst, 1, 1) NOT IN ('M', 'F', 'I', 'S', 'T')) AS n_other
  FROM joined
  UNION ALL
  SELECT 'dest_qa_faa' AS flag,
    count(*) FILTER (WHERE substr(dest_qa_faa, 1, 1) = 'M') AS n_m,
    count(*) FILTER (WHERE substr(dest_qa_faa, 1, 1) = 'F') AS n_f,
    count(*) FILTER (WHERE substr(dest_qa_faa, 1, 1) = 'I') AS n_i,
    count(*) FILTER (WHERE substr(dest_qa_faa, 1, 1) = 'S') AS n_s,
    count(*) FILTER (WHERE substr(dest_qa_faa, 1, 1) = 'T') AS n_t,
    count(*) FILTER (WHERE dest_qa_faa IS NULL) AS n_null,
    count(*) FILTER (WHERE dest_qa_faa IS NOT NULL AND substr(dest_qa_faa, 1, 1) NOT IN ('M', 'F', 'I', 'S', 'T')) AS n_other
  FROM joined
  UNION ALL
  SELECT 'dest_qa_name' AS flag,
    count(*) FILTER (WHERE substr(dest_qa_name, 1, 1) = 'M') AS n_m,
    count(*) FILTER (WHERE substr(dest_qa_name, 1, 1) = 'F') AS n_f,
    count(*) FILTER (WHERE substr(dest_qa_name, 1, 1) = 'I') AS n_i,
    count(*) FILTER (WHERE substr(dest_qa_name, 1, 1) = 'S') AS n_s,
    count(*) FILTER (WHERE substr(dest_qa_name, 1, 1) = 'T') AS n_t,
    count(*) FILTER (WHERE dest_qa_name IS NULL) AS n_null,
    count(*) FILTER (WHERE dest_qa_name IS NOT NULL AND substr(dest_qa_name, 1, 1) NOT IN ('M', 'F', 'I', 'S', 'T')) AS n_other
  FROM joined
  UNION ALL
  SELECT 'dest_qa_lat' AS flag,
    count(*) FILTER (WHERE substr(dest_qa_lat, 1, 1) = 'M') AS n_m,
    count(*) FILTER (WHERE substr(dest_qa_lat, 1, 1) = 'F') AS n_f,
    count(*) FILTER (WHERE substr(dest_qa_lat, 1, 1) = 'I') AS n_i,
    count(*) FILTER (WHERE substr(dest_qa_lat, 1, 1) = 'S') AS n_s,
    count(*) FILTER (WHERE substr(dest_qa_lat, 1, 1) = 'T') AS n_t,
    count(*) FILTER (WHERE dest_qa_lat IS NULL) AS n_null,
    count(*) FILTER (WHERE dest_qa_lat IS NOT NULL AND substr(dest_qa_lat, 1, 1) NOT IN ('M', 'F', 'I', 'S', 'T')) AS n_other
  FROM joined
  UNION ALL
  SELECT 'dest_qa_lon' AS flag,
    count(*) FILTER (WHERE substr(dest_qa_lon, 1, 1) = 'M') AS n_m,
    count(*) FILTER (WHERE substr(dest_qa_lon, 1, 1) = 'F') AS n_f,
    count(*) FILTER (WHERE substr(dest_qa_lon, 1, 1) = 'I') AS n_i,
    count(*) FILTER (WHERE substr(dest_qa_lon, 1, 1) = 'S') AS n_s,
    count(*) FILTER (WHERE substr(dest_qa_lon, 1, 1) = 'T') AS n_t,
    count(*) FILTER (WHERE dest_qa_lon IS NULL) AS n_null,
    count(*) FILTER (WHERE dest_qa_lon IS NOT NULL AND substr(dest_qa_lon, 1, 1) NOT IN ('M', 'F', 'I', 'S', 'T')) AS n_other
  FROM joined
  UNION ALL
  SELECT 'dest_qa_alt' AS flag,
    count(*) FILTER (WHERE substr(dest_qa_alt, 1, 1) = 'M') AS n_m,
    count(*) FILTER (WHERE substr(dest_qa_alt, 1, 1) = 'F') AS n_f,
    count(*) FILTER (WHERE substr(dest_qa_alt, 1, 1) = 'I') AS n_i,
    count(*) FILTER (WHERE substr(dest_qa_alt, 1, 1) = 'S') AS n_s,
    count(*) FILTER (WHERE substr(dest_qa_alt, 1, 1) = 'T') AS n_t,
    count(*) FILTER (WHERE dest_qa_alt IS NULL) AS n_null,
    count(*) FILTER (WHERE dest_qa_alt IS NOT NULL AND substr(dest_qa_alt, 1, 1) NOT IN ('M', 'F', 'I', 'S', 'T')) AS n_other
  FROM joined
  UNION ALL
  SELECT 'dest_qa_tz' AS flag,
    count(*) FILTER (WHERE substr(dest_qa_tz, 1, 1) = 'M') AS n_m,
    count(*) FILTER (WHERE substr(dest_qa_tz, 1, 1) = 'F') AS n_f,
    count(*) FILTER (WHERE substr(dest_qa_tz, 1, 1) = 'I') AS n_i,
    count(*) FILTER (WHERE substr(dest_qa_tz, 1, 1) = 'S') AS n_s,
    count(*) FILTER (WHERE substr(dest_qa_tz, 1, 1) = 'T') AS n_t,
    count(*) FILTER (WHERE dest_qa_tz IS NULL) AS n_null,
    count(*) FILTER (WHERE dest_qa_tz IS NOT NULL AND substr(dest_qa_tz, 1, 1) NOT IN ('M', 'F', 'I', 'S', 'T')) AS n_other
  FROM joined
  UNION ALL
  SELECT 'dest_qa_dst' AS flag,
    count(*) FILTER (WHERE substr(dest_qa_dst, 1, 1) = 'M') AS n_m,
    count(*) FILTER (WHERE substr(dest_qa_dst, 1, 1) = 'F') AS n_f,
    count(*) FILTER (WHERE substr(dest_qa_dst, 1, 1) = 'I') AS n_i,
    count(*) FILTER (WHERE substr(dest_qa_dst, 1, 1) = 'S') AS n_s,
    count(*) FILTER (WHERE substr(dest_qa_dst, 1, 1) = 'T') AS n_t,
    count(*) FILTER (WHERE dest_qa_dst IS NULL) AS n_null,
    count(*) FILTER (WHERE dest_qa_dst IS NOT NULL AND substr(dest_qa_dst, 1, 1) NOT IN ('M', 'F', 'I', 'S', 'T')) AS n_other
  FROM joined
  UNION ALL
  SELECT 'planes_qa_tailnum' AS flag,
    count(*) FILTER (WHERE substr(planes_qa_tailnum, 1, 1) = 'M') AS n_m,
    count(*) FILTER (WHERE substr(planes_qa_tailnum, 1, 1) = 'F') AS n_f,
    count(*) FILTER (WHERE substr(planes_qa_tailnum, 1, 1) = 'I') AS n_i,
    count(*) FILTER (WHERE substr(planes_qa_tailnum, 1, 1) = 'S') AS n_s,
    count(*) FILTER (WHERE substr(planes_qa_tailnum, 1, 1) = 'T') AS n_t,
    count(*) FILTER (WHERE planes_qa_tailnum IS NULL) AS n_null,
    count(*) FILTER (WHERE planes_qa_tailnum IS NOT NULL AND substr(planes_qa_tailnum, 1, 1) NOT IN ('M', 'F', 'I', 'S', 'T')) AS n_other
  FROM joined
  UNION ALL
  SELECT 'planes_qa_year' AS flag,
    count(*) FILTER (WHERE substr(planes_qa_year, 1, 1) = 'M') AS n_m,
    count(*) FILTER (WHERE substr(planes_qa_year, 1, 1) = 'F') AS n_f,
    count(*) FILTER (WHERE substr(planes_qa_year, 1, 1) = 'I') AS n_i,
    count(*) FILTER (WHERE substr(planes_qa_year, 1, 1) = 'S') AS n_s,
    count(*) FILTER (WHERE substr(planes_qa_year, 1, 1) = 'T') AS n_t,
    count(*) FILTER (WHERE planes_qa_year IS NULL) AS n_null,
    count(*) FILTER (WHERE planes_qa_year IS NOT NULL AND substr(planes_qa_year, 1, 1) NOT IN ('M', 'F', 'I', 'S', 'T')) AS n_other
  FROM joined
  UNION ALL
  SELECT 'planes_qa_type' AS flag,
    count(*) FILTER (WHERE substr(planes_qa_type, 1, 1) = 'M') AS n_m,
    count(*) FILTER (WHERE substr(planes_qa_type, 1, 1) = 'F') AS n_f,
    count(*) FILTER (WHERE substr(planes_qa_type, 1, 1) = 'I') AS n_i,
    count(*) FILTER (WHERE substr(planes_qa_type, 1, 1) = 'S') AS n_s,
    count(*) FILTER (WHERE substr(planes_qa_type, 1, 1) = 'T') AS n_t,
    count(*) FILTER (WHERE planes_qa_type IS NULL) AS n_null,
    count(*) FILTER (WHERE planes_qa_type IS NOT NULL AND substr(planes_qa_type, 1, 1) NOT IN ('M', 'F', 'I', 'S', 'T')) AS n_other
  FROM joined
  UNION ALL
  SELECT 'planes_qa_manufacturer' AS flag,
    count(*) FILTER (WHERE substr(planes_qa_manufacturer, 1, 1) = 'M') AS n_m,
    count(*) FILTER (WHERE substr(planes_qa_manufacturer, 1, 1) = 'F') AS n_f,
    count(*) FILTER (WHERE substr(planes_qa_manufacturer, 1, 1) = 'I') AS n_i,
    count(*) FILTER (WHERE substr(planes_qa_manufacturer, 1, 1) = 'S') AS n_s,
    count(*) FILTER (WHERE substr(planes_qa_manufacturer, 1, 1) = 'T') AS n_t,
    count(*) FILTER (WHERE planes_qa_manufacturer IS NULL) AS n_null,
    count(*) FILTER (WHERE planes_qa_manufacturer IS NOT NULL AND substr(planes_qa_manufacturer, 1, 1) NOT IN ('M', 'F', 'I', 'S', 'T')) AS n_other
  FROM joined
  UNION ALL
  SELECT 'planes_qa_model' AS flag,
    count(*) FILTER (WHERE substr(planes_qa_model, 1, 1) = 'M') AS n_m,
    count(*) FILTER (WHERE substr(planes_qa_model, 1, 1) = 'F') AS n_f,
    count(*) FILTER (WHERE substr(planes_qa_model, 1, 1) = 'I') AS n_i,
    count(*) FILTER (WHERE substr(planes_qa_model, 1, 1) = 'S') AS n_s,
    count(*) FILTER (WHERE substr(planes_qa_model, 1, 1) = 'T') AS n_t,
    count(*) FILTER (WHERE planes_qa_model IS NULL) AS n_null,
    count(*) FILTER (WHERE planes_qa_model IS NOT NULL AND substr(planes_qa_model, 1, 1) NOT IN ('M', 'F', 'I', 'S', 'T')) AS n_other
  FROM joined
  UNION ALL
  SELECT 'planes_qa_engines' AS flag,
    count(*) FILTER (WHERE substr(planes_qa_engines, 1, 1) = 'M') AS n_m,
    count(*) FILTER (WHERE substr(planes_qa_engines, 1, 1) = 'F') AS n_f,
    count(*) FILTER (WHERE substr(planes_qa_engines, 1, 1) = 'I') AS n_i,
    count(*) FILTER (WHERE substr(planes_qa_engines, 1, 1) = 'S') AS n_s,
    count(*) FILTER (WHERE substr(planes_qa_engines, 1, 1) = 'T') AS n_t,
    count(*) FILTER (WHERE planes_qa_engines IS NULL) AS n_null,
    count(*) FILTER (WHERE planes_qa_engines IS NOT NULL AND substr(planes_qa_engines, 1, 1) NOT IN ('M', 'F', 'I', 'S', 'T')) AS n_other
  FROM joined
  UNION ALL
  SELECT 'planes_qa_seats' AS flag,
    count(*) FILTER (WHERE substr(planes_qa_seats, 1, 1) = 'M') AS n_m,
    count(*) FILTER (WHERE substr(planes_qa_seats, 1, 1) = 'F') AS n_f,
    count(*) FILTER (WHERE substr(planes_qa_seats, 1, 1) = 'I') AS n_i,
    count(*) FILTER (WHERE substr(planes_qa_seats, 1, 1) = 'S') AS n_s,
    count(*) FILTER (WHERE substr(planes_qa_seats, 1, 1) = 'T') AS n_t,
    count(*) FILTER (WHERE planes_qa_seats IS NULL) AS n_null,
    count(*) FILTER (WHERE planes_qa_seats IS NOT NULL AND substr(planes_qa_seats, 1, 1) NOT IN ('M', 'F', 'I', 'S', 'T')) AS n_other
  FROM joined
  UNION ALL
  SELECT 'planes_qa_speed' AS flag,
    count(*) FILTER (WHERE substr(planes_qa_speed, 1, 1) = 'M') AS n_m,
    count(*) FILTER (WHERE substr(planes_qa_speed, 1, 1) = 'F') AS n_f,
    count(*) FILTER (WHERE substr(planes_qa_speed, 1, 1) = 'I') AS n_i,
    count(*) FILTER (WHERE substr(planes_qa_speed, 1, 1) = 'S') AS n_s,
    count(*) FILTER (WHERE substr(planes_qa_speed, 1, 1) = 'T') AS n_t,
    count(*) FILTER (WHERE planes_qa_speed IS NULL) AS n_null,
    count(*) FILTER (WHERE planes_qa_speed IS NOT NULL AND substr(planes_qa_speed, 1, 1) NOT IN ('M', 'F', 'I', 'S', 'T')) AS n_other
  FROM joined
  UNION ALL
  SELECT 'planes_qa_engine' AS flag,
    count(*) FILTER (WHERE substr(planes_qa_engine, 1, 1) = 'M') AS n_m,
    count(*) FILTER (WHERE substr(planes_qa_engine, 1, 1) = 'F') AS n_f,
    count(*) FILTER (WHERE substr(planes_qa_engine, 1, 1) = 'I') AS n_i,
    count(*) FILTER (WHERE substr(planes_qa_engine, 1, 1) = 'S') AS n_s,
    count(*) FILTER (WHERE substr(planes_qa_engine, 1, 1) = 'T') AS n_t,
    count(*) FILTER (WHERE planes_qa_engine IS NULL) AS n_null,
    count(*) FILTER (WHERE planes_qa_engine IS NOT NULL AND substr(planes_qa_engine, 1, 1) NOT IN ('M', 'F', 'I', 'S', 'T')) AS n_other
  FROM joined
) m

-- Rows per (table, flag, code) of the three flagged aviation tables, NULL being its own code.
WITH airports_flagged AS ({{airport_quality_flags}}),
planes_flagged AS ({{plane_quality_flags}}),
flights_flagged AS ({{flight_quality_flags}})
  SELECT 'airports' AS table_name, 'qa_faa' AS flag, qa_faa AS code, count(*) AS n FROM airports_flagged GROUP BY qa_faa
UNION ALL
  SELECT 'airports' AS table_name, 'qa_name' AS flag, qa_name AS code, count(*) AS n FROM airports_flagged GROUP BY qa_name
UNION ALL
  SELECT 'airports' AS table_name, 'qa_lat' AS flag, qa_lat AS code, count(*) AS n FROM airports_flagged GROUP BY qa_lat
UNION ALL
  SELECT 'airports' AS table_name, 'qa_lon' AS flag, qa_lon AS code, count(*) AS n FROM airports_flagged GROUP BY qa_lon
UNION ALL
  SELECT 'airports' AS table_name, 'qa_alt' AS flag, qa_alt AS code, count(*) AS n FROM airports_flagged GROUP BY qa_alt
UNION ALL
  SELECT 'airports' AS table_name, 'qa_tz' AS flag, qa_tz AS code, count(*) AS n FROM airports_flagged GROUP BY qa_tz
UNION ALL
  SELECT 'airports' AS table_name, 'qa_dst' AS flag, qa_dst AS code, count(*) AS n FROM airports_flagged GROUP BY qa_dst
UNION ALL
  SELECT 'planes' AS table_name, 'qa_tailnum' AS flag, qa_tailnum AS code, count(*) AS n FROM planes_flagged GROUP BY qa_tailnum
UNION ALL
  SELECT 'planes' AS table_name, 'qa_year' AS flag, qa_year AS code, count(*) AS n FROM planes_flagged GROUP BY qa_year
UNION ALL
  SELECT 'planes' AS table_name, 'qa_type' AS flag, qa_type AS code, count(*) AS n FROM planes_flagged GROUP BY qa_type
UNION ALL
  SELECT 'planes' AS table_name, 'qa_manufacturer' AS flag, qa_manufacturer AS code, count(*) AS n FROM planes_flagged GROUP BY qa_manufacturer
UNION ALL
  SELECT 'planes' AS table_name, 'qa_model' AS flag, qa_model AS code, count(*) AS n FROM planes_flagged GROUP BY qa_model
UNION ALL
  SELECT 'planes' AS table_name, 'qa_engines' AS flag, qa_engines AS code, count(*) AS n FROM planes_flagged GROUP BY qa_engines
UNION ALL
  SELECT 'planes' AS table_name, 'qa_seats' AS flag, qa_seats AS code, count(*) AS n FROM planes_flagged GROUP BY qa_seats
UNION ALL
  SELECT 'planes' AS table_name, 'qa_speed' AS flag, qa_speed AS code, count(*) AS n FROM planes_flagged GROUP BY qa_speed
UNION ALL
  SELECT 'planes' AS table_name, 'qa_engine' AS flag, qa_engine AS code, count(*) AS n FROM planes_flagged GROUP BY qa_engine
UNION ALL
  SELECT 'flights' AS table_name, 'qa_carrier' AS flag, qa_carrier AS code, count(*) AS n FROM flights_flagged GROUP BY qa_carrier
UNION ALL
  SELECT 'flights' AS table_name, 'qa_tailnum' AS flag, qa_tailnum AS code, count(*) AS n FROM flights_flagged GROUP BY qa_tailnum
UNION ALL
  SELECT 'flights' AS table_name, 'qa_flight' AS flag, qa_flight AS code, count(*) AS n FROM flights_flagged GROUP BY qa_flight
UNION ALL
  SELECT 'flights' AS table_name, 'qa_air_time' AS flag, qa_air_time AS code, count(*) AS n FROM flights_flagged GROUP BY qa_air_time
UNION ALL
  SELECT 'flights' AS table_name, 'qa_distance' AS flag, qa_distance AS code, count(*) AS n FROM flights_flagged GROUP BY qa_distance
UNION ALL
  SELECT 'flights' AS table_name, 'qa_year_month_day' AS flag, qa_year_month_day AS code, count(*) AS n FROM flights_flagged GROUP BY qa_year_month_day
UNION ALL
  SELECT 'flights' AS table_name, 'qa_hour_minute' AS flag, qa_hour_minute AS code, count(*) AS n FROM flights_flagged GROUP BY qa_hour_minute
UNION ALL
  SELECT 'flights' AS table_name, 'qa_dep_arr_time' AS flag, qa_dep_arr_time AS code, count(*) AS n FROM flights_flagged GROUP BY qa_dep_arr_time
UNION ALL
  SELECT 'flights' AS table_name, 'qa_dep_arr_delay' AS flag, qa_dep_arr_delay AS code, count(*) AS n FROM flights_flagged GROUP BY qa_dep_arr_delay
UNION ALL
  SELECT 'flights' AS table_name, 'qa_origin_dest' AS flag, qa_origin_dest AS code, count(*) AS n FROM flights_flagged GROUP BY qa_origin_dest
UNION ALL
  SELECT 'flights' AS table_name, 'qa_distance_airtime' AS flag, qa_distance_airtime AS code, count(*) AS n FROM flights_flagged GROUP BY qa_distance_airtime

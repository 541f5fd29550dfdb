-- Per failed single-column rule, each distinct raw value that failed it and how often.
WITH airports_flagged AS ({{airport_quality_flags}}),
planes_flagged AS ({{plane_quality_flags}}),
flights_flagged AS ({{flight_quality_flags}})
  SELECT 'airports' AS table_name, 'qa_faa' AS flag, qa_faa AS code, faa AS value, count(*) AS n
  FROM airports_flagged WHERE qa_faa IS NOT NULL GROUP BY qa_faa, faa
UNION ALL
  SELECT 'airports' AS table_name, 'qa_name' AS flag, qa_name AS code, name AS value, count(*) AS n
  FROM airports_flagged WHERE qa_name IS NOT NULL GROUP BY qa_name, name
UNION ALL
  SELECT 'airports' AS table_name, 'qa_lat' AS flag, qa_lat AS code, lat AS value, count(*) AS n
  FROM airports_flagged WHERE qa_lat IS NOT NULL GROUP BY qa_lat, lat
UNION ALL
  SELECT 'airports' AS table_name, 'qa_lon' AS flag, qa_lon AS code, lon AS value, count(*) AS n
  FROM airports_flagged WHERE qa_lon IS NOT NULL GROUP BY qa_lon, lon
UNION ALL
  SELECT 'airports' AS table_name, 'qa_alt' AS flag, qa_alt AS code, alt AS value, count(*) AS n
  FROM airports_flagged WHERE qa_alt IS NOT NULL GROUP BY qa_alt, alt
UNION ALL
  SELECT 'airports' AS table_name, 'qa_tz' AS flag, qa_tz AS code, tz AS value, count(*) AS n
  FROM airports_flagged WHERE qa_tz IS NOT NULL GROUP BY qa_tz, tz
UNION ALL
  SELECT 'airports' AS table_name, 'qa_dst' AS flag, qa_dst AS code, dst AS value, count(*) AS n
  FROM airports_flagged WHERE qa_dst IS NOT NULL GROUP BY qa_dst, dst
UNION ALL
  SELECT 'planes' AS table_name, 'qa_tailnum' AS flag, qa_tailnum AS code, tailnum AS value, count(*) AS n
  FROM planes_flagged WHERE qa_tailnum IS NOT NULL GROUP BY qa_tailnum, tailnum
UNION ALL
  SELECT 'planes' AS table_name, 'qa_year' AS flag, qa_year AS code, year AS value, count(*) AS n
  FROM planes_flagged WHERE qa_year IS NOT NULL GROUP BY qa_year, year
UNION ALL
  SELECT 'planes' AS table_name, 'qa_type' AS flag, qa_type AS code, type AS value, count(*) AS n
  FROM planes_flagged WHERE qa_type IS NOT NULL GROUP BY qa_type, type
UNION ALL
  SELECT 'planes' AS table_name, 'qa_manufacturer' AS flag, qa_manufacturer AS code, manufacturer AS value, count(*) AS n
  FROM planes_flagged WHERE qa_manufacturer IS NOT NULL GROUP BY qa_manufacturer, manufacturer
UNION ALL
  SELECT 'planes' AS table_name, 'qa_model' AS flag, qa_model AS code, model AS value, count(*) AS n
  FROM planes_flagged WHERE qa_model IS NOT NULL GROUP BY qa_model, model
UNION ALL
  SELECT 'planes' AS table_name, 'qa_engines' AS flag, qa_engines AS code, engines AS value, count(*) AS n
  FROM planes_flagged WHERE qa_engines IS NOT NULL GROUP BY qa_engines, engines
UNION ALL
  SELECT 'planes' AS table_name, 'qa_seats' AS flag, qa_seats AS code, seats AS value, count(*) AS n
  FROM planes_flagged WHERE qa_seats IS NOT NULL GROUP BY qa_seats, seats
UNION ALL
  SELECT 'planes' AS table_name, 'qa_speed' AS flag, qa_speed AS code, speed AS value, count(*) AS n
  FROM planes_flagged WHERE qa_speed IS NOT NULL GROUP BY qa_speed, speed
UNION ALL
  SELECT 'planes' AS table_name, 'qa_engine' AS flag, qa_engine AS code, engine AS value, count(*) AS n
  FROM planes_flagged WHERE qa_engine IS NOT NULL GROUP BY qa_engine, engine
UNION ALL
  SELECT 'flights' AS table_name, 'qa_carrier' AS flag, qa_carrier AS code, carrier AS value, count(*) AS n
  FROM flights_flagged WHERE qa_carrier IS NOT NULL GROUP BY qa_carrier, carrier
UNION ALL
  SELECT 'flights' AS table_name, 'qa_tailnum' AS flag, qa_tailnum AS code, tailnum AS value, count(*) AS n
  FROM flights_flagged WHERE qa_tailnum IS NOT NULL GROUP BY qa_tailnum, tailnum
UNION ALL
  SELECT 'flights' AS table_name, 'qa_flight' AS flag, qa_flight AS code, flight AS value, count(*) AS n
  FROM flights_flagged WHERE qa_flight IS NOT NULL GROUP BY qa_flight, flight
UNION ALL
  SELECT 'flights' AS table_name, 'qa_air_time' AS flag, qa_air_time AS code, air_time AS value, count(*) AS n
  FROM flights_flagged WHERE qa_air_time IS NOT NULL GROUP BY qa_air_time, air_time
UNION ALL
  SELECT 'flights' AS table_name, 'qa_distance' AS flag, qa_distance AS code, distance AS value, count(*) AS n
  FROM flights_flagged WHERE qa_distance IS NOT NULL GROUP BY qa_distance, distance

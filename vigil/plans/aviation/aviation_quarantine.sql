-- Flagged rows that cannot be identified, with the reasons.
SELECT 'airports' AS table_name, ['qa_faa:' || qa_faa] AS reasons, [faa, name, lat, lon, alt, tz, dst] AS record
FROM ({{airport_quality_flags}}) WHERE qa_faa IS NOT NULL
UNION ALL
SELECT 'planes', ['qa_tailnum:' || qa_tailnum], [tailnum, year, type, manufacturer, model, engines, seats, speed, engine]
FROM ({{plane_quality_flags}}) WHERE qa_tailnum IS NOT NULL
UNION ALL
SELECT 'flights', list_filter(['qa_year_month_day:' || qa_year_month_day, 'qa_origin_dest:' || qa_origin_dest],
                              lambda r: r IS NOT NULL),
       [year, month, day, dep_time, dep_delay, arr_time, arr_delay, carrier, tailnum, flight, origin, dest, air_time,
        distance, hour, minute]
FROM ({{flight_quality_flags}}) WHERE qa_year_month_day IS NOT NULL OR qa_origin_dest IS NOT NULL

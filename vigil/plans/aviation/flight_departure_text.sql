-- Raw flights plus the scheduled departure as fixed-width text built from the raw cells.
SELECT year, month, day, dep_time, dep_delay, arr_time, arr_delay, carrier, tailnum, flight,
  origin, dest, air_time, distance, hour, minute,
  CASE WHEN trim(year) IS NULL OR trim(year) = '' OR trim(month) IS NULL OR trim(month) = ''
         OR trim(day) IS NULL OR trim(day) = '' OR trim(hour) IS NULL OR trim(hour) = ''
         OR trim(minute) IS NULL OR trim(minute) = '' THEN NULL
       ELSE
         (CASE WHEN length(trim(year)) >= 4 THEN trim(year) ELSE lpad(trim(year), 4, '0') END) || '-' ||
         (CASE WHEN length(trim(month)) >= 2 THEN trim(month) ELSE lpad(trim(month), 2, '0') END) || '-' ||
         (CASE WHEN length(trim(day)) >= 2 THEN trim(day) ELSE lpad(trim(day), 2, '0') END) || ' ' ||
         (CASE WHEN length(trim(hour)) >= 2 THEN trim(hour) ELSE lpad(trim(hour), 2, '0') END) || ':' ||
         (CASE WHEN length(trim(minute)) >= 2 THEN trim(minute) ELSE lpad(trim(minute), 2, '0') END) || ':00'
  END AS dep_datetime_text
FROM flights

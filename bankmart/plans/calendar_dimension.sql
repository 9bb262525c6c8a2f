-- The 2023-2025 date dimension with ISO weeks, Indonesian names and holiday flags (DuckDB).
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date, CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
       ['Januari','Februari','Maret','April','Mei','Juni','Juli','Agustus','September','Oktober','November','Desember'][month(d)] AS month_name,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year, CAST(day(d) AS INTEGER) AS day_of_month, CAST(isodow(d) AS INTEGER) AS day_of_week,
       ['Senin','Selasa','Rabu','Kamis','Jumat','Sabtu','Minggu'][isodow(d)] AS day_name, isodow(d) >= 6 AS is_weekend,
       CAST(d AS DATE) IN (SELECT holiday_date FROM public_holidays) AS is_holiday
FROM generate_series(DATE '2023-01-01', DATE '2025-12-31', INTERVAL 1 DAY) s(d)
